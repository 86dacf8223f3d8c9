"""Shuffle large numbers of small integer entries by packing them into compressed rows.

Buckets can far outnumber the entries a task has in memory, in which case packing one row per bucket
would yield single-entry rows. Entries are therefore shuffled to a bounded number of partitions.
Each partition then splits its rows into finer buckets, with a bounded fan-out per level, and groups
them with Spark's partition-local sort.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shareledger.llm.arrays import is_run_start

_PACKED_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "entries": pa.binary(), "rider": pa.binary()}
)
PACKED_SCHEMA = from_arrow_schema(_PACKED_ARROW_SCHEMA)
_FANOUT = 256


@dataclass(frozen=True)
class PackedShuffle:
    """Groups entries by hash bucket. Each entry is a column of an int64 matrix.

    Attributes:
        route: Hash function. An entry's bucket is its hash modulo the bucket count.
        buckets: The partition count, followed by the bucket count at each split level.
        bucket_entries: Approximate number of entries per bucket, and buffered per task.
    """

    route: Callable[[np.ndarray], np.ndarray]
    buckets: tuple[int, ...]
    bucket_entries: int

    @classmethod
    def sized_for(
        cls,
        route: Callable[[np.ndarray], np.ndarray],
        total: int,
        bucket_entries: int,
        num_tasks: int,
    ) -> "PackedShuffle":
        """Create a shuffle sized for about `total` entries and `num_tasks` shuffle tasks."""
        min_buckets = total // bucket_entries + 1
        buckets = [max(num_tasks, min(min_buckets, _FANOUT))]
        while buckets[-1] < min_buckets:
            buckets.append(
                buckets[-1] * min(math.ceil(min_buckets / buckets[-1]), _FANOUT)
            )
        return cls(route, tuple(buckets), bucket_entries)

    def pack(self, entries: np.ndarray, cut: int = 0) -> pa.RecordBatch:
        """Pack entries into one `PACKED_SCHEMA` row per bucket at split level `cut`.

        Fields are delta-encoded, so those that change little between entries compress well.
        """
        num_buckets = self.buckets[cut]
        compressor = zstandard.ZstdCompressor(1)
        bucket_ids = (self.route(entries) % np.uint64(num_buckets)).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts = np.flatnonzero(is_run_start(bucket_ids[order]))
        packed = [
            bytes([len(entries)])
            + compressor.compress(_encode_byte_planes(entries.take(indices, axis=1)))
            for indices in np.split(order, starts)[1:]
        ]
        columns = [
            bucket_ids[order[starts]].astype(np.int64),
            packed,
            [None] * len(packed),
        ]
        return pa.record_batch(columns, schema=_PACKED_ARROW_SCHEMA)

    def gather(
        self,
        packed_df: DataFrame,
        work: Callable[[np.ndarray], pa.RecordBatch],
        schema: StructType | str = PACKED_SCHEMA,
    ) -> DataFrame:
        """Shuffle by bucket and apply `work` to each bucket, passing `rider` rows through."""
        df = packed_df.repartitionById(self.buckets[0], F.col("bucket").cast("int"))
        for level in range(1, len(self.buckets)):
            split_buckets = partial(
                _map_buckets, partial(self.pack, cut=level), self.bucket_entries
            )
            df = df.mapInArrow(split_buckets, PACKED_SCHEMA).sortWithinPartitions(
                "bucket"
            )
        return df.mapInArrow(partial(_map_buckets, work, math.inf), schema)

    def rider(self, table: pa.Table, partition_key: int) -> pa.RecordBatch:
        """Serialize a task's side output as a passthrough row, so one pass yields both outputs."""
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        columns = [
            [partition_key % self.buckets[0]],
            [None],
            [sink.getvalue().to_pybytes()],
        ]
        return pa.record_batch(columns, schema=_PACKED_ARROW_SCHEMA)


def extract_passthrough_rows(packed_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize the side output stored in the `rider` column of `packed_df`."""

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (
            payload for batch in batches for payload in batch["rider"].to_pylist()
        ):
            yield from pa.ipc.open_stream(payload)

    return packed_df.select("rider").dropna().mapInArrow(deserialize, schema)


def _map_buckets(
    work: Callable[[np.ndarray], pa.RecordBatch],
    most: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `work` to each bucket in turn, flushing early once `most` entries are buffered."""
    buffer, count, current_bucket = [], 0, None
    decompressor = zstandard.ZstdDecompressor()

    def drain_buffer() -> np.ndarray:
        entries = np.concatenate(buffer, axis=1)
        buffer.clear()
        return entries

    for batch in batches:
        for row, (bucket, packed) in enumerate(
            zip(batch["bucket"].to_pylist(), batch["entries"])
        ):
            if not packed.is_valid:
                yield batch.slice(row, 1)
                continue
            if buffer and (bucket != current_bucket or count >= most):
                yield work(drain_buffer())
                count = 0
            data = packed.as_py()
            buffer.append(
                _decode_byte_planes(decompressor.decompress(data[1:]), data[0])
            )
            count = count + buffer[-1].shape[1]
            current_bucket = bucket
    if buffer:
        yield work(drain_buffer())


def _encode_byte_planes(entries: np.ndarray) -> bytes:
    """Delta- and zigzag-encode each field, then transpose the values into byte planes."""
    deltas = entries.copy()
    deltas[:, 1:] -= entries[:, :-1]
    zigzag = (deltas << 1) ^ (deltas >> 63)
    return (
        zigzag.view(np.uint8).reshape(len(entries), -1, 8).transpose(0, 2, 1).tobytes()
    )


def _decode_byte_planes(planes: bytes, num_fields: int) -> np.ndarray:
    entry_bytes = (
        np.frombuffer(planes, np.uint8)
        .reshape(num_fields, 8, -1)
        .transpose(0, 2, 1)
        .copy()
    )
    zigzag = entry_bytes.view(np.uint64)[:, :, 0]
    return ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64).cumsum(axis=1)
