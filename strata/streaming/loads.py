"""Run streaming queries until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strata.sources.tables import Batch, Table

BatchHandler = Callable[[DataFrame, Batch], None]

# PySpark starts the Py4J callback server on the first ``foreachBatch`` call, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = Lock()


@dataclass(frozen=True)
class Load:
    """A streaming load that appends each micro-batch to a table exactly once.

    ``finish`` transforms each micro-batch, for operations that streaming plans do not support. If ``may_widen``
    is set, a micro-batch whose columns differ from the table's overwrites the table.
    """

    stream: DataFrame
    table: Table
    checkpoint: str
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    may_widen: bool = False

    def write(self, df: DataFrame, batch: Batch) -> None:
        df = self.finish(df)
        if (
            self.may_widen
            and self.table.exists()
            and self.table.read().columns != df.columns
        ):
            self.table.overwrite(df, batch)
        else:
            self.table.append(df, batch)


@dataclass(frozen=True, kw_only=True)
class ReducingStreamingLoad(Load):
    """A streaming load that overwrites its table with ``reduce`` applied to the union of existing and new rows.

    Existing rows are dropped if their columns differ, since a source replays all its rows after schema widening.
    """

    reduce: Callable[[DataFrame], DataFrame]

    def write(self, df: DataFrame, batch: Batch) -> None:
        df = self.finish(df)
        if self.table.exists() and set(
            (existing_df := self.table.read()).columns
        ) == set(df.columns):
            df = existing_df.unionByName(df)
        self.table.overwrite(self.reduce(df), batch)


def run_loads(*loads: Load) -> None:
    """Run the loads concurrently, waiting for all of them to terminate before raising any failure."""
    with ExitStack() as stack:
        for load in loads:
            stack.callback(
                _start(
                    load.stream, load.checkpoint, load.write, "append"
                ).awaitTermination
            )
    for load in loads:
        if not load.table.exists():
            load.table.create_if_missing(load.finish(load.stream).schema)


def consume_stream(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each micro-batch of new data since ``checkpoint``, then stop.

    After a crash, the last micro-batch is replayed with the same rows and the same ``Batch`` identifier.
    """
    _start(stream, checkpoint, handler, output_mode).awaitTermination()


def _start(
    stream: DataFrame, checkpoint: str, handler: BatchHandler, output_mode: str
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "a micro-batch cannot tell its query unless PYSPARK_PIN_THREAD is left on"
            )
        handler(batch_df, Batch(query_id, batch_id))

    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
