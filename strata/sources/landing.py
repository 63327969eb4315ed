"""Landing zone that stores each pull as JSON Lines, with one folder per entity.

A pull is stored at ``<entity>/<entity>_<YYYYMMDD_HHMMSS>.json``. External tools may write this as a single
file. This library writes a folder of that name containing part files from one or more deliveries, so that
a pull can be written in parallel and late-arriving pages can be appended.

A late page must sort between pages that have already landed, so each line carries its page number. The number
is appended to the record in binary, encoded as spaces and tabs. JSON ignores trailing whitespace, so other
readers see the record unchanged.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from strata.sources.folders import Folder, FolderSequence, file_stream

_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_NAME = "(empty)"
_BLANK_DIGITS = " \t"


class LandingZone:
    """Raw lines stored under ``folder``. Each delivery is written exactly once, and landed data is immutable."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._deliveries = FolderSequence(folder / "_deliveries", "delivery=")

    def entities(self) -> list[str]:
        return [_unescape(name) for name in self.folder.names()]

    def add(self, lines: DataFrame) -> None:
        """Write rows of ``entity``, ``source_file``, ``page``, ``position`` and ``raw_line`` as one delivery.

        Rows where ``is_receipt`` is true are stored separately for ``read_receipts``. One atomic rename commits
        both lines and receipts; the lines are then moved to their pull folders.
        """
        is_record = ~F.col("is_receipt")
        encoded_page = F.translate(F.bin("page"), "01", _BLANK_DIGITS)
        encoded_df = lines.withColumns(
            {
                "entity": F.when(is_record, F.col("entity")),
                "source_file": F.when(is_record, F.col("source_file")),
                "raw_line": F.concat(
                    F.rtrim("raw_line", F.lit(_BLANK_DIGITS)), encoded_page
                ),
            }
        )
        partition_cols = ("is_receipt", "entity", "source_file")
        writer = (
            encoded_df.sortWithinPartitions(*partition_cols, "page", "position")
            .select(*partition_cols, "raw_line")
            .write
        )
        self.resume()
        with self._deliveries.folder.staging() as staging_folder:
            target = self._deliveries[len(self._deliveries)]
            writer.partitionBy(*partition_cols).option("maxRecordsPerFile", 0).text(
                staging_folder.path
            )
            if staging_folder.names():
                staging_folder.publish_as(target)
        self.resume()

    def resume(self) -> bool:
        """Move the latest delivery's pending lines to their pull folders, including any left by a crash.

        Return False if there are no deliveries.
        """
        delivery_no = len(self._deliveries) - 1
        if delivery_no < 0:
            return False
        records_folder = self._deliveries[delivery_no] / "is_receipt=false"
        for entity in records_folder.names():
            for pull in (records_folder / entity).names():
                pull_folder = self._folder_of(_parse_partition_value(entity)) / _escape(
                    _parse_partition_value(pull)
                )
                # A pull stored as a single file is already complete.
                if not pull_folder.is_file():
                    (records_folder / entity / pull).publish_as(
                        pull_folder / f"delivery={delivery_no}"
                    )
        return True

    def read(self, entity: str) -> DataFrame:
        """Read an entity's lines: ``source_file``, ``file_split`` (the sort key within a pull) and ``raw_line``."""
        return _read_lines(self.folder.spark.read, self._folder_of(entity))

    def read_stream(self, entity: str, **options: str) -> DataFrame:
        """Stream the rows of ``read``. ``options`` are passed to the file source, e.g. ``maxBytesPerTrigger``."""
        return _read_lines(
            file_stream(self.folder.spark, **options), self._folder_of(entity)
        )

    def read_receipts(self) -> DataFrame:
        """Read the ``raw_line`` of every receipt."""
        self._deliveries.folder.create()
        lines = self.folder.spark.read.text(
            self._deliveries.folder.path, recursiveFileLookup=True
        )
        return lines.filter(
            F.col("_metadata.file_path").contains("/is_receipt=true/")
        ).toDF("raw_line")

    def _folder_of(self, entity: str) -> Folder:
        return self.folder / _escape(entity)


def _read_lines(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    folder.create()
    path = F.col("_metadata.file_path")
    file_name = F.col("_metadata.file_name")
    stored_line = F.col("value")
    is_delivery = F.substring_index(path, "/", -2).startswith("delivery=")
    pull_name = F.when(
        is_delivery, F.substring_index(F.substring_index(path, "/", -3), "/", 1)
    ).otherwise(file_name)
    raw_line = F.when(
        is_delivery, F.rtrim(stored_line, F.lit(_BLANK_DIGITS))
    ).otherwise(stored_line)
    encoded_page = F.substr(
        stored_line.cast("binary"), F.octet_length("raw_line") + 1
    ).cast("string")
    page = F.conv(F.translate(encoded_page, _BLANK_DIGITS, "01"), 2, -10).cast("bigint")
    return (
        reader.options(recursiveFileLookup=True, lineSep="\n")
        .text(folder.path)
        .withColumns({"_name": pull_name, "raw_line": raw_line})
        .select(
            _unescape_uri(F.col("_name")).alias("source_file"),
            F.struct(
                page.alias("page"), F.col("_metadata.file_block_start").alias("offset")
            ).alias("file_split"),
            "raw_line",
        )
    )


def _parse_partition_value(folder_name: str) -> str:
    value = folder_name.split("=", 1)[1]
    return "" if value == _EMPTY_PARTITION else unquote(value)


def _escape(name: str) -> str:
    """Encode an untrusted name as a single path segment, preventing hidden names and path traversal."""
    escaped = quote(name, safe="")
    if escaped.startswith(("_", ".")):
        return f"%{ord(escaped[0]):02X}{escaped[1:]}"
    return escaped or _EMPTY_NAME


def _unescape(name: str) -> str:
    return "" if name == _EMPTY_NAME else unquote(name)


def _unescape_uri(name: Column) -> Column:
    """Decode a name like ``_unescape``, first removing the extra layer of percent-encoding added by the URI."""
    stored_name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    decoded_name = F.coalesce(
        F.try_url_decode(F.replace(stored_name, F.lit("+"), F.lit("%2B"))), stored_name
    )
    return (
        F.when(name.contains("%"), decoded_name)
        .when(name == _EMPTY_NAME, "")
        .otherwise(name)
    )
