"""Streaming sources that read ledger tables in place.

A table consists of a base file or folder plus the folders added by later commits. Spark's file
source monitors both and tracks processed files in its checkpoint, so a restarted query reads only
the data committed since it stopped.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shareledger.sources.files import Location, list_data_files, read_parquet
from shareledger.sources.ledger import table_paths
from shareledger.sources.schemas import SCHEMAS
from shareledger.sources.store import Store

BATCH_BYTES = 8 << 30


class TableReplacedError(ValueError):
    """Raised when rows already consumed by a stream are no longer part of the source table."""


def file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a reader that loads whole files, oldest first, about `batch_bytes` per micro-batch."""
    # By default, Spark ignores files more than a week older than the newest file.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def read_table_stream(
    spark: SparkSession, ledger_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table's committed rows using its declared schema."""
    store = Store(spark, ledger_dir)
    schema = SCHEMAS[table]
    paths = table_paths(store, table)

    def read_stream(source_paths: Sequence[str], **options: str) -> DataFrame:
        reader = (
            file_stream_reader(spark, batch_bytes).schema(schema).options(**options)
        )
        return reader.parquet(
            _paths_to_glob(source_paths or [f"{store.folder}/_nothing"])
        ).select(*schema.names)

    # Only the base folder can have partition columns encoded in its subfolder names.
    is_folder = paths and Location(spark, paths[0]).is_folder()
    base_df = (
        read_stream(paths[:1], basePath=paths[0])
        if is_folder
        else read_stream(paths[:1])
    )
    return base_df.union(read_stream(paths[1:]))


def check_append_only(
    spark: SparkSession, ledger_dir: str, table: str, manifest_dir: str
) -> None:
    """Track a table's files in `manifest_dir`; raise `TableReplacedError` on change or removal."""
    manifest = Location(spark, manifest_dir)
    files = list_data_files(spark, table_paths(Store(spark, ledger_dir), table))
    if manifest.exists():
        tracked_files = read_parquet(spark, [str(manifest)], files.schema)
        if missing_file := tracked_files.exceptAll(files).first():
            raise TableReplacedError(
                f"table {table} has not just grown since it was last streamed: {missing_file.path} is "
                "changed or no longer part of it. Start again in a new output folder."
            )
        files = files.exceptAll(tracked_files)
    files.write.mode("append").parquet(str(manifest))


def _paths_to_glob(paths: Sequence[str]) -> str:
    """Build a glob matching exactly `paths`, since a streaming source accepts only one path."""
    common_parent = posixpath.commonprefix(list(paths)).rpartition("/")[0]
    if not common_parent:
        raise ValueError("the commits to a streamed table must lie on one file system")
    return f"{common_parent}/{{{','.join(path[len(common_parent) + 1 :] for path in paths)}}}"
