"""Path utilities and atomic writes for any file system that Spark can access."""

import re
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shareledger.session import run_concurrently
from shareledger.sources.schemas import empty_table

_URI_SCHEME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")


class Location:
    """A fully qualified path to a file or folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/").replace(":///", ":/")
        if not _URI_SCHEME_PATTERN.match(self._text):
            self._text = self._fs.makeQualified(self._path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "Location":
        """Resolve `child` against this folder; a fully qualified `child` is used as is."""
        return Location(
            self.spark, child if _URI_SCHEME_PATTERN.match(child) else f"{self}/{child}"
        )

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def names(self, pattern: str) -> list[str]:
        """List the names in this folder that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus((self / pattern)._path)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically write `text` to this file, which must not already exist."""
        staging_path = self._draft()
        stream = self._fs.create(staging_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._adopt(staging_path)

    def publish_table(self, df: DataFrame) -> None:
        """Atomically write `df` as Parquet to this folder, which must not already exist."""
        staging_path = self._draft()
        df.write.parquet(str(staging_path))
        self._adopt(staging_path)

    def _draft(self) -> "Location":
        return Location(
            self.spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )

    def _adopt(self, staging_path: "Location") -> None:
        if self.exists() or not self._fs.rename(staging_path._path, self._path):
            raise FileExistsError(
                f"{self} exists already; is another job writing there?"
            )


class OwnedFolder(Location):
    """A unique path under `parent` whose contents the current run owns and may delete."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        super().__init__(parent.spark, f"{parent}/{self.name}")

    def discard(self, child: str) -> None:
        self._fs.delete((self / child)._path, True)

    def hand_files_to(self, target: Location) -> None:
        """Move each data file atomically into the `target` folder, keeping its unique name."""
        for name in self.names("part-*"):
            (target / name)._adopt(self / name)


class ScratchFolder(Location):
    """A uniquely named temporary folder, deleted by `discard` or on application exit."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the data files in `paths` with their `path`, `length` and `modified` time."""
    if not paths:
        return empty_table(
            spark, StructType.fromDDL("path string, length long, modified long")
        )
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files.select(
        "path", "length", F.unix_millis("modificationTime").alias("modified")
    )


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read Parquet files and folders, returning an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def write_missing_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    folder: str,
    input_fingerprint: str,
) -> dict[str, DataFrame]:
    """Write each table to `<folder>/<name>` unless it already exists, then read them all back.

    Raises `ValueError` if the folder holds tables that do not match `input_fingerprint`.
    """
    marker_file = Location(spark, folder) / "_made_from"
    if not marker_file.exists() and not any(
        (Location(spark, folder) / name).exists() for name in tables
    ):
        marker_file.publish_text(input_fingerprint)
    if not marker_file.exists() or marker_file.read_text() != input_fingerprint:
        raise ValueError(
            f"{folder} already holds tables that were made from other input"
        )

    def get_or_create_table(name: str) -> DataFrame:
        target = Location(spark, folder) / name
        if not target.exists():
            target.publish_table(tables[name])
        return spark.read.schema(tables[name].schema).parquet(str(target))

    return dict(zip(tables, run_concurrently(spark, get_or_create_table, tables)))
