"""The scheduled entry point: land new pulls, load bronze and silver, and publish gold."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import total
from strata.layers import bronze, gold, silver
from strata.layers.landing import land_responses
from strata.schemas import ENTITIES, list_lake_tables
from strata.sources.datasets import read_responses
from strata.sources.lake import Lake
from strata.streaming.loads import run_loads

log = logging.getLogger(__name__)

STAGE_NAMES = ("landing", "bronze", "silver", "gold")
RETRY_DELAY_SECONDS = 120
_UNIT_COLUMNS = ("quantity", "total_items", "total_quantity_sold", "total_units_sold")

Stage = Callable[[], None]


def run_once(
    lake: Lake,
    responses: DataFrame | None,
    dedupe: bool = True,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Bring every table in ``lake`` up to date. Idempotent: a rerun without new pulls changes no rows.

    ``responses`` may be ``None`` if another tool writes files to the landing zone. With ``dedupe``, the
    ``gold/latest_*`` tables count the latest version of each record; without it, ``gold/*`` include duplicates.
    """
    run_stages(stages(lake, responses, dedupe), retry_delay)


def stages(lake: Lake, responses: DataFrame | None, dedupe: bool) -> dict[str, Stage]:
    """Return the stages by name, in execution order. Each resumes where it stopped, so it is safe to retry."""

    def load_landing() -> None:
        if responses is not None:
            land_responses(responses, lake.landing)

    def load_bronze() -> None:
        run_loads(*(bronze.load(lake, entity) for entity in ENTITIES))

    def load_silver() -> None:
        run_loads(*(silver.load(lake, entity) for entity in ENTITIES))

    def publish_gold() -> None:
        gold.publish_all(lake, dedupe)

    return dict(
        zip(STAGE_NAMES, (load_landing, load_bronze, load_silver, publish_gold))
    )


def run_stages(named_stages: Mapping[str, Stage], retry_delay: float) -> None:
    """Run stages in order, retrying each once on failure. A failed retry aborts the run."""
    for name, stage in named_stages.items():
        start_time = time.monotonic()
        try:
            stage()
        except Exception as error:
            log.warning(
                "stage %s failed and is retried in %s s: %s", name, retry_delay, error
            )
            time.sleep(retry_delay)
            stage()
        log.info("stage %s took %.1f s", name, time.monotonic() - start_time)


def summarize_tables(lake: Lake, dedupe: bool = True) -> DataFrame:
    """Return row count, units and revenue for each of the nine tables; null where a table lacks the column."""

    def summarize_table(name: str) -> DataFrame:
        df = lake.table(name).read()
        units = next(
            (column for column in _UNIT_COLUMNS if column in df.columns),
            F.lit(None).cast("bigint"),
        )
        revenue = "total_revenue" if "total_revenue" in df.columns else F.lit(None)
        return df.select(
            F.lit(name).alias("table_path"),
            F.count("*").alias("row_count"),
            F.sum(units).alias("units"),
            total(revenue).alias("revenue"),
        )

    return reduce(DataFrame.union, map(summarize_table, list_lake_tables(dedupe)))


def hourly_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run all layers on the service's responses without deduplicating snapshots, and summarize the tables."""
    lake = Lake(spark, lake_dir)
    run_once(lake, read_responses(spark, data_dir), dedupe=False)
    return summarize_tables(lake, dedupe=False)
