"""Landing layer: write the paginated API responses of each pull as JSON Lines, one record per line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.concurrency import repartition_small_scan
from strata.functions.dates import snapshot_file_name
from strata.operators.joins import lookup_join
from strata.operators.json_text import parse_objects, read_json, split_arrays
from strata.operators.versions import get_earliest_pull_time
from strata.schemas import ENTITIES, INTEGER, TEXT, record
from strata.sources.datasets import read_responses
from strata.sources.lake import Lake
from strata.sources.landing import LandingZone
from strata.sources.scratch import materialize

_RECEIPT_SCHEMA = record(
    source_file=TEXT, response_no=INTEGER, entity=TEXT, reason=TEXT, body_length=INTEGER
)
_PAGE_KEY = ["source_file", "response_no"]


def land_responses(responses: DataFrame, zone: LandingZone) -> None:
    """Write the pages that are not yet in ``zone``, with a receipt (audit record) for each.

    The pages of a pull may arrive out of order and across multiple runs. A page whose body is not a JSON array is
    rejected, but can still be landed once it has been refetched.
    """
    body, records = F.col("body"), F.col("records")
    error = (
        F.when(body.isNull(), "no_body")
        .when(body.rlike(r"\A\s*\["), "broken_array")
        .otherwise("not_an_array")
    )
    reason = F.when(records.isNull(), error).alias("reason")
    receipt = F.to_json(
        F.struct(*_PAGE_KEY, "entity", reason, F.length(body).alias("body_length"))
    )
    lines = split_arrays(_new_pages(responses, zone), body, "records").select(
        "entity",
        "source_file",
        F.col("response_no").alias("page"),
        F.posexplode(F.array_prepend(F.coalesce(records, F.array()), receipt)).alias(
            "position", "raw_line"
        ),
    )
    zone.add(lines.withColumn("is_receipt", F.col("position") == 0))


def _new_pages(responses: DataFrame, zone: LandingZone) -> DataFrame:
    def repartition(df: DataFrame) -> DataFrame:
        return repartition_small_scan(df, *_PAGE_KEY, in_ranges=True)

    pages = responses.withColumn(
        "source_file", snapshot_file_name("entity", "pulled_at")
    )
    if not zone.resume():
        return repartition(pages)
    landed = read_receipts(zone).filter(F.isnull("reason"))
    missing = materialize(
        pages.select(*_PAGE_KEY, "pulled_at").join(landed, _PAGE_KEY, "left_anti")
    )
    # Unlike the join, the timestamp filter can be pushed down so the scan skips the bodies of earlier pulls.
    return repartition(
        pages.filter(F.col("pulled_at") >= get_earliest_pull_time(missing))
    ).join(missing, missing.columns, "left_semi")


def restore_files(archived: DataFrame, entity: str, zone: LandingZone) -> None:
    """Restore archived lines missing from ``zone`` to their source files, treating each line as a separate page."""
    # JSON parsers treat CR and LF alike, but only LF would split the record across lines.
    single_line = F.replace("raw_line", F.lit("\n"), F.lit("\r"))
    repartitioned = repartition_small_scan(
        archived, "source_file", "record_no", in_ranges=True
    )
    lines = repartitioned.select(
        "source_file", F.col("record_no").alias("page"), single_line.alias("raw_line")
    )
    if zone.resume() or entity in zone.entities():
        existing = zone.read(entity).select("source_file", "file_split.page")
        whole_files = existing.filter(F.isnull("page")).distinct()
        lines = lookup_join(
            lines.join(existing, existing.columns, "left_anti"),
            whole_files,
            "source_file",
            "left_anti",
        )
    constants = {
        "entity": F.lit(entity),
        "is_receipt": F.lit(False),
        "position": F.lit(0),
    }
    zone.add(lines.withColumns(constants))


def split_at_last_file(archived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split archived lines into those from earlier files and those from the last file, ordered by file name."""
    is_last = F.col("source_file") == F.lit(
        archived.agg(F.max("source_file")).first()[0]
    )
    return archived.filter(~is_last), archived.filter(is_last)


def read_receipts(zone: LandingZone) -> DataFrame:
    """Return one row per attempt to land a page. ``reason`` is the rejection reason, or null on success."""
    return (
        zone.read_receipts()
        .select(read_json(F.col("raw_line"), _RECEIPT_SCHEMA).alias("receipt"))
        .select("receipt.*")
    )


def read_rejections(zone: LandingZone) -> DataFrame:
    """Return one row per rejected page that has not landed since, using the attempt with the longest body."""
    attempts = read_receipts(zone).groupBy(*_PAGE_KEY, "entity")
    longest_attempt = F.max(F.struct("body_length", "reason")).alias("why")
    pages = attempts.agg(F.every(F.isnotnull("reason")).alias("open"), longest_attempt)
    return pages.filter("open").select(*_PAGE_KEY, "entity", "why.*")


def land_api_snapshots(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land every pull and return each landed line with its snapshot name, record ID and field count."""
    zone = Lake(spark, lake_dir).landing
    land_responses(read_responses(spark, data_dir), zone)
    entities = sorted({*ENTITIES, *zone.entities()})
    lines = reduce(
        DataFrame.union,
        (zone.read(entity).withColumn("entity", F.lit(entity)) for entity in entities),
    )
    return parse_objects(lines, F.col("raw_line"), record(id=INTEGER), "record").select(
        "entity",
        F.regexp_replace("source_file", r"\.json\z", "").alias("snapshot"),
        F.col("record.id").alias("record_id"),
        F.array_size(F.array_distinct(F.json_object_keys("raw_line"))).alias(
            "field_count"
        ),
        "raw_line",
    )


def rejected_api_responses(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land every pull and return the pages that must be refetched, with their rejection reasons."""
    zone = Lake(spark, lake_dir).landing
    land_responses(read_responses(spark, data_dir), zone)
    return read_rejections(zone).select(
        "response_no", "entity", "source_file", "reason", "body_length"
    )
