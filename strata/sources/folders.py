"""Folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Cap the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
MICRO_BATCH_BYTES = 2**40


def file_stream(spark: SparkSession, **options: str) -> DataStreamReader:
    """Create a file stream reader. ``options`` are passed to the file source, e.g. ``maxFilesPerTrigger``."""
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(MICRO_BATCH_BYTES))
    # By default, the file source silently skips files more than a week older than the latest one it has seen.
    return spark.readStream.options(maxFileAge="36500d", **options)


class Folder:
    """Path wrapper for the file system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden, or ``[]`` if the folder is missing."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match under this folder in sorted order, or ``None``."""
        matches = self._files.globStatus((self / pattern)._location)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._files.create((self / name)._location, False)) as stream:
            stream.write(content)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new staging subfolder hidden from Spark readers. Any remaining contents are deleted on exit."""
        staging_folder = TemporaryFolder(self, "_staging/")
        try:
            yield staging_folder
        finally:
            staging_folder.remove()

    def publish_as(self, target: Folder) -> None:
        """Atomically rename a completed staging folder to ``target``. Fails if ``target`` already exists."""
        self._files.mkdirs(target._location.getParent())
        no_overwrite = self.spark.sparkContext._gateway.new_array(
            self._hadoop("Options$Rename"), 0
        )
        file_context = self._hadoop("FileContext").getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(self._location, target._location, no_overwrite)

    def new_child(self, prefix: str, temporary: bool) -> TemporaryFolder:
        """Create a uniquely named subfolder. If ``temporary`` is set, it is deleted when the application exits."""
        child = TemporaryFolder(self, prefix)
        child.create()
        if temporary:
            self._files.deleteOnExit(child._location)
        return child

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _location(self) -> JavaObject:
        return self._hadoop("Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Folder):
    """A folder with a newly generated unique name. This is the only folder type that supports deletion."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._location, True)


class FolderSequence:
    """Subfolders of ``folder`` numbered consecutively from 0, zero-padded so that names sort numerically."""

    def __init__(self, folder: Folder, prefix: str):
        self.folder, self._prefix = folder, prefix

    def __getitem__(self, number: int) -> Folder:
        return self.folder / f"{self._prefix}{number:010}"

    def __len__(self) -> int:
        """Count the subfolders by exponential search, using O(log n) existence checks."""
        upper_bound = 0
        while self[upper_bound].exists():
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound),
            True,
            lo=(upper_bound + 1) // 2,
            key=lambda number: not self[number].exists(),
        )
