"""Find the shingles each document shares with other documents, in a single pass over the texts.

Each task assigns IDs to its documents and groups them into chunks. Shingle counts are
pre-aggregated per chunk before being shuffled to their buckets, so even a shingle that occurs in
every document sends its bucket only one entry per chunk. The buckets emit totals for the shared
shingles, which are then regrouped by chunk. Text is never shuffled or joined, and nothing is
broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shareledger.llm.arrays import (
    Lists,
    factorize,
    lengths_to_offsets,
    is_run_start,
    mix64,
)
from shareledger.llm.packed_shuffle import (
    PACKED_SCHEMA,
    PackedShuffle,
    extract_passthrough_rows,
)
from shareledger.llm.shingles import fingerprints, shingle_sets
from shareledger.session import shuffle_parallelism
from shareledger.sources.scratch import materialize

_BUCKET_SHINGLES = 750_000
# One word plus a trailing space. Only used to size the buckets, and at most three times too high.
_BYTES_PER_SHINGLE = 6
# Sentinel counts for entries that the buckets only forward. The first marks a shingle already sent
# by an earlier set in the chunk. The second marks an entry whose shingle field holds the set size.
_SENT_BEFORE, _SIZE_NOTE = 0, -1


def count_shingles(
    texts_df: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return document metadata and match candidates for a DataFrame of `key` and `text`.

    The metadata has one row per document: its `key`, a document ID (`holder`), and the `size` and
    `fingerprint` of its shingle set. Among documents with identical sets, at least the one with the
    lowest ID is processed further.

    The candidates are documents that share at least `percent` percent of their shingles. Each has
    its set `size`, its shared `shingles` in ascending order of frequency, and a parallel
    `first_holders` array with the lowest document ID containing each shingle.
    """
    estimated_shingles = (
        texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_SHINGLE
    # Use at least sqrt(total), so that one shingle's entries from all chunks also fit in a bucket.
    bucket_size = max(_BUCKET_SHINGLES, math.isqrt(estimated_shingles))
    num_tasks = shuffle_parallelism(texts_df.sparkSession)
    out, back = (
        PackedShuffle.sized_for(key_fn, estimated_shingles, bucket_size, num_tasks)
        for key_fn in (_shingle_partition_key, _chunk_partition_key)
    )
    docs_df = texts_df.select(
        "key", F.monotonically_increasing_id().alias("holder"), "text"
    )
    packed_df = docs_df.mapInArrow(partial(_emit_shingles, out, width), PACKED_SCHEMA)
    shared_counts_df = materialize(
        out.gather(packed_df, partial(_emit_shared_counts, back))
    )
    metadata_schema = StructType.fromDDL("holder long, size long, fingerprint binary")
    metadata_df = materialize(
        extract_passthrough_rows(
            shared_counts_df, StructType([texts_df.schema["key"], *metadata_schema])
        )
    )
    return metadata_df, back.gather(
        shared_counts_df.filter(F.col("rider").isNull()),
        partial(_collect_candidates, percent),
        "holder long, size long, shingles array<long>, first_holders array<long>",
    )


def _shingle_partition_key(entries: np.ndarray) -> np.ndarray:
    _, doc_id, shingle, count = entries
    return mix64(shingle + doc_id * (count <= _SENT_BEFORE))


def _chunk_partition_key(entries: np.ndarray) -> np.ndarray:
    return mix64(mix64(entries[0]))


def _emit_shingles(
    out: PackedShuffle, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for metadata, shingles in _iter_chunks(batches, width, out.bucket_entries):
        yield out.rider(
            metadata,
            int(_chunk_partition_key(metadata["holder"].to_numpy()[None, :1])[0]),
        )
        yield out.pack(_build_entries(metadata, shingles))


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], width: int, bucket_size: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group batches into chunks, yielding each chunk's metadata and concatenated shingle sets."""
    metadata_batches = []
    shingles = []
    entry_count = 0
    for batch in batches:
        sets = shingle_sets(batch["text"], width)
        metadata = batch.drop_columns("text").append_column(
            "size", pa.array(sets.lengths)
        )
        metadata_batches.append(
            metadata.append_column("fingerprint", fingerprints(sets))
        )
        shingles.append(sets.values)
        entry_count += len(sets.values) + len(sets)
        if 2 * entry_count >= bucket_size:
            yield pa.Table.from_batches(metadata_batches), np.concatenate(shingles)
            metadata_batches = []
            shingles = []
            entry_count = 0
    if entry_count:
        yield pa.Table.from_batches(metadata_batches), np.concatenate(shingles)


def _build_entries(metadata: pa.Table, shingles: np.ndarray) -> np.ndarray:
    """Build (chunk ID, document ID, shingle, count) entries for a chunk's distinct shingle sets."""
    doc_ids = metadata["holder"].to_numpy()
    sizes = metadata["size"].to_numpy()
    is_first = np.zeros(len(metadata), bool)
    is_first[
        np.unique(factorize(metadata["fingerprint"].to_pylist()), return_index=True)[1]
    ] = True
    should_emit = is_first & (sizes > 0)
    shingles = shingles[np.repeat(should_emit, sizes)]
    doc_ids = doc_ids[should_emit]
    sizes = sizes[should_emit]

    entries = np.full((4, len(shingles) + len(sizes)), _SENT_BEFORE)
    chunk_id, doc_id, shingle, count = entries
    chunk_id[:] = metadata["holder"][0].as_py()
    np.concatenate([np.repeat(doc_ids, sizes), doc_ids], out=doc_id)
    np.concatenate([shingles, sizes], out=shingle)
    order = np.argsort(shingles)
    run_starts = np.flatnonzero(is_run_start(shingles[order]))
    count[np.minimum.reduceat(order, run_starts)] = np.diff(
        run_starts, append=len(order)
    )
    count[len(shingles) :] = _SIZE_NOTE
    return entries


def _emit_shared_counts(back: PackedShuffle, entries: np.ndarray) -> pa.RecordBatch:
    """Emit a bucket's shared-shingle entries with their total counts and lowest document IDs."""
    _, doc_id, shingle, count = entries
    min_doc_id = doc_id.copy()
    _combine_counts(np.flatnonzero(count > _SENT_BEFORE), shingle, count, min_doc_id)
    return back.pack(
        np.vstack([entries.compress(count != 1, axis=1), min_doc_id[count != 1]])
    )


def _collect_candidates(percent: int, entries: np.ndarray) -> pa.RecordBatch:
    """Return one row per document with enough shared shingles, given all entries of its chunk."""
    _, doc_id, shingle, count, min_doc_id = entries
    size_idx = np.flatnonzero(count == _SIZE_NOTE)
    shared_idx = np.flatnonzero(count != _SIZE_NOTE)
    _combine_counts(shared_idx, shingle, count, min_doc_id, np.maximum)
    size_idx = size_idx[np.argsort(doc_id[size_idx])]
    doc_idx = np.searchsorted(doc_id[size_idx], doc_id[shared_idx])
    shared_counts = np.bincount(doc_idx, minlength=len(size_idx))
    is_candidate = 100 * shared_counts >= percent * shingle[size_idx]
    selected_idx = shared_idx[is_candidate[doc_idx]]
    selected_idx = selected_idx[np.argsort(shingle[selected_idx])]
    selected_idx = selected_idx[np.lexsort((count[selected_idx], doc_id[selected_idx]))]
    offsets = lengths_to_offsets(shared_counts[is_candidate])
    return pa.record_batch(
        {
            "holder": doc_id[size_idx[is_candidate]],
            "size": shingle[size_idx[is_candidate]],
            "shingles": Lists(shingle[selected_idx], offsets).to_arrow(),
            "first_holders": Lists(min_doc_id[selected_idx], offsets).to_arrow(),
        }
    )


def _combine_counts(
    indices: np.ndarray,
    shingle: np.ndarray,
    count: np.ndarray,
    min_doc_id: np.ndarray,
    count_reducer: np.ufunc = np.add,
) -> None:
    """Update entries at `indices` in place with their shingle's aggregate count and lowest ID."""
    indices = indices[np.argsort(shingle[indices])]
    run_starts = np.flatnonzero(is_run_start(shingle[indices]))
    run_lengths = np.diff(run_starts, append=len(indices))
    for field, reducer in ((count, count_reducer), (min_doc_id, np.minimum)):
        field[indices] = np.repeat(
            reducer.reduceat(field[indices], run_starts), run_lengths
        )
