"""Write pages to dictionary-compressed WARC files, and read such files.

Records are compressed individually to allow random access, which prevents compression across
pages. A shared dictionary trained on a bounded sample of the records recovers those savings.

Tasks stream files to and from the folder through Arrow's file systems. They write uniquely named
staging files, and only the files from task attempts that Spark accepts are committed, so a lost
executor leaves no partial files or duplicate records in the output.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shareledger.llm import warc_format
from shareledger.llm.frames import (
    join_lookup,
    bounded_sample,
    configure_session,
    sanitize_text,
)
from shareledger.llm.warc_format import Capture
from shareledger.sources.files import Location
from shareledger.sources.scratch import materialize

SUFFIX = ".warc.zst"

_STAGING_DIR = "_drafts"
_FILE_STATS_SCHEMA = pa.schema(
    {"file": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 << 20
_MAX_BYTES_PER_CHAR = 4


@dataclass(frozen=True)
class WriteOptions:
    """Options for writing WARC archives.

    The dictionary is trained on at most `sample_records` records of any size, whose payloads and
    URLs total at most `sample_bytes`. Sampled payloads over `excerpt_bytes` are cut to that size,
    keeping the head and tail, where pages are most similar. Files roll over at `file_bytes`.
    """

    min_revisit_bytes: int = 100
    dictionary_bytes: int = 112_640
    sample_records: int = 2000
    sample_bytes: int = 16 << 20
    excerpt_bytes: int = 128 << 10
    level: int = 6
    file_bytes: int = 256 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    options: WriteOptions = WriteOptions(),
    *,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per page to a new `folder`; return each `file`'s `records` and `bytes`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id
    gets a response record and the others get revisit records. A null `html` becomes an empty
    payload, and long payloads are never truncated. A null id and a null or empty URL are read back
    as null; spaces and control characters in a URL are percent-encoded. A page without an id is
    never the target of a revisit. Duplicate rows produce duplicate records, and empty input
    produces a folder with no files. Other columns are ignored.
    """
    spark = pages.sparkSession
    configure_session(spark)
    target = Location(spark, folder)
    if target.exists():
        raise FileExistsError(f"{target} exists already")
    captures = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        sanitize_text(url).alias("url"),
        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"),
    )
    dictionary = _train_compression_dictionary(captures, captured_at, options)
    fs, path = _open(str(target))
    fs.create_dir(f"{path}/{_STAGING_DIR}")
    write_partition = partial(
        _write_staged_files, str(target), dictionary, captured_at, options
    )
    schema = from_arrow_schema(_FILE_STATS_SCHEMA)
    staged = materialize(
        _mark_revisits(captures, options).mapInArrow(write_partition, schema)
    )
    return materialize(
        staged.mapInArrow(partial(_commit_staged_files, str(target)), schema)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in `folder` as one row per record: `file`, `offset` and `Record` fields.

    A truncated file or a checksum mismatch fails the job.
    """
    configure_session(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return listing.select("path").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _sample_captures(captures: DataFrame, options: WriteOptions) -> list[Capture]:
    """Return a hash-based training sample, with at least one page unless the input is empty."""
    max_bytes = min(options.excerpt_bytes, options.sample_bytes // 2)
    head, tail = (
        F.substring("payload", start, max_bytes // 2)
        for start in (1, -(max_bytes // 2))
    )
    payload = F.when(F.octet_length("payload") > max_bytes, F.concat(head, tail))
    excerpts = captures.select(
        "page_id",
        F.substring("url", 1, max_bytes // _MAX_BYTES_PER_CHAR).alias("url"),
        payload.otherwise(F.col("payload")).alias("payload"),
    )
    size = F.octet_length("payload") + F.octet_length("url")
    row_count, avg_size = excerpts.agg(F.count("*"), F.avg(size)).first()
    max_rows = min(options.sample_records, int(options.sample_bytes / (avg_size or 1)))
    # This unpartitioned window covers only the sample, in the single task that produced it.
    running_window = Window.orderBy(F.xxhash64("*")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample = bounded_sample(excerpts, excerpts.columns, row_count, max_rows)
    flagged = sample.withColumn(
        "fits", F.sum(size).over(running_window) <= options.sample_bytes
    )
    # Duplicate rows are sampled together, so a heavily duplicated table may yield an empty sample.
    rows = flagged.filter("fits").drop("fits").collect() or excerpts.take(1)
    return [Capture(*row) for row in rows]


def _train_compression_dictionary(
    captures: DataFrame, captured_at: datetime, options: WriteOptions
) -> bytes:
    records = [
        warc_format.format_record(page, captured_at)
        for page in _sample_captures(captures, options)
    ]
    return (
        warc_format.train_dictionary(records, options.dictionary_bytes)
        if records
        else b""
    )


def _mark_revisits(captures: DataFrame, options: WriteOptions) -> DataFrame:
    """Add the `Capture` fields `original_id` and `original_url` to mark duplicate payloads.

    Groups by digest rather than by payload, and joins back only the duplicated digests.
    """
    digest = F.sha2("payload", 256)
    originals = (
        captures.filter(F.octet_length("payload") >= options.min_revisit_bytes)
        .select(digest.alias("key"), "page_id", "url")
        .groupBy("key")
        .agg(
            F.min(
                F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
            ).alias("value"),
            F.count("*").alias("pages"),
        )
        .filter(F.col("pages") > 1)
    )
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first.page_id")), F.col("first")
    )
    return join_lookup(captures, digest, originals, "first").select(
        *captures.columns,
        original.page_id.alias("original_id"),
        original.url.alias("original_url"),
    )


def _open(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_staged_files(
    folder: str,
    dictionary: bytes,
    captured_at: datetime,
    options: WriteOptions,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = _open(folder)
    compressor = warc_format.create_record_compressor(dictionary, options.level)
    frames = (
        compressor.compress(warc_format.format_record(Capture(**row), captured_at))
        for batch in batches
        for row in batch.to_pylist()
    )
    for first_frame in frames:
        name, record_count = uuid.uuid4().hex + SUFFIX, 1
        with fs.open_output_stream(
            f"{path}/{_STAGING_DIR}/{name}", None, _BATCH_BYTES
        ) as stream:
            size = stream.write(
                warc_format.build_dictionary_frame(dictionary) + first_frame
            )
            while size < options.file_bytes and (frame := next(frames, None)):
                size, record_count = size + stream.write(frame), record_count + 1
        yield pa.record_batch(
            [[name], [record_count], [size]], schema=_FILE_STATS_SCHEMA
        )


def _commit_staged_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _open(folder)
    for batch in batches:
        for name in batch["file"].to_pylist():
            # An earlier attempt of this task may have already moved the file.
            if fs.get_file_info(f"{path}/{name}").type == FileType.NotFound:
                fs.move(f"{path}/{_STAGING_DIR}/{name}", f"{path}/{name}")
        yield batch


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for location in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, path = _open(location)
        with fs.open_input_stream(path, None, _BATCH_BYTES) as stream:
            for offset, record in warc_format.read_frames(stream):
                rows.append(
                    (path.rpartition("/")[2], offset, *warc_format.parse_record(record))
                )
                size += len(record)
                if size >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                    rows, size = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
