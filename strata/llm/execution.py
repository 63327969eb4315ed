"""Cluster execution helpers for the corpus operators."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache, wraps
from pathlib import Path
from typing import AnyStr, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import strata
from strata.llm.arrays import SLICE_BYTES, text_slices
from strata.sources.scratch import materialize, new_scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Model = TypeVar("Model")


def store(
    df: DataFrame, write: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up its upstream shuffle files.

    The files are no longer needed, but Spark would keep them until the next JVM garbage collection, and
    a corpus shuffle is as large as the corpus itself.
    """
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return write(df)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at the slice size Python processes. Each batch has several off-heap copies."""
    return _temporary_conf(spark, _ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def store_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint ``df`` with a unique row ID in column ``name``. Once written, IDs are stable across task retries."""
    return store(df.withColumn(name, F.monotonically_increasing_id()))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def map_texts(
    texts: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to a few megabytes of whole texts at a time, returning one value per text."""
    ship_library(SparkSession.active())

    def process_batch(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in text_slices(batch)]
        )
        _release_memory()
        return results

    return F.arrow_udf(process_batch, result_type)(texts)


def _release_memory() -> None:
    """Release unused buffers to the OS. Workers outlive their tasks and would hold the memory through later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def worker_model(build: Callable[[AnyStr], Model]) -> Callable[[AnyStr], Model]:
    """Cache the model built from a file's contents across a worker's tasks. Building any other model evicts it."""

    @wraps(build)
    def wrapper(contents: AnyStr) -> Model:
        return _cached_model(build, contents)

    return wrapper


@lru_cache(maxsize=1)
def _cached_model(build: Callable[[AnyStr], Model], contents: AnyStr) -> Model:
    return build(contents)


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Distribute this library's source to the executors so they do not need it installed."""
    package_dir = Path(strata.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    scratch_dir = new_scratch(spark)
    archive_name = f"{scratch_dir.path.rpartition('/')[2]}.zip"
    scratch_dir.write_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile((scratch_dir / archive_name).path)
