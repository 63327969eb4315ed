"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Components of an ISO-8601 timestamp.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"

# Landing files are named <entity>_<YYYYMMDD_HHMMSS>.json.
_FILE_SUFFIX_PATTERN = r"_(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})\.json"


def parse_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text to a timestamp, or null if invalid. The zone defaults to UTC and the time to midnight.

    The format is validated first because a plain cast also accepts strings such as ``2024`` or ``10:15``.
    """
    text = F.trim(text)
    with_zone = (
        F.when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_zone.try_cast(TimestampType())


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def calendar_months_between(end_date: Column | str, start_date: Column | str) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``, ignoring the day of month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def snapshot_file_name(entity: Column | str, pulled_at: Column | str) -> Column:
    """Build the landing file name for one snapshot of an entity."""
    day = utc_day(pulled_at)
    second_of_day = F.pmod(F.unix_seconds(pulled_at), SECONDS_PER_DAY)
    date_parts = (F.year(day), F.month(day), F.dayofmonth(day))
    time_parts = (
        F.floor(second_of_day / SECONDS_PER_HOUR),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return F.format_string(
        "%s_%04d%02d%02d_%02d%02d%02d.json", entity, *date_parts, *time_parts
    )


def snapshot_time(file_name: Column) -> Column:
    """Parse the snapshot timestamp from a landing file name; null if the name or timestamp is invalid."""
    suffix = F.right(file_name, F.lit(len("_YYYYMMDD_HHMMSS.json")))
    iso_text = F.regexp_replace(suffix, _FILE_SUFFIX_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return F.when(file_name.endswith(".json"), iso_text).try_cast(TimestampType())
