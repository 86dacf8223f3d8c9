"""Find words at edit distance 1 within a block by comparing dense tiles of code points.

Two distinct words are one insertion, deletion or substitution apart if and only if their common
prefix and suffix lengths sum to at least the longer word's length minus one. Words are stored as
rows of padded forward and reversed matrices, so each length is the index of the first mismatch.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shareledger.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    rebatch_by_key,
)

NEAR_WORDS_SCHEMA = "word string, n_near long, nearest string, nearest_n long"

# Number of code points compared per step, which bounds memory use.
_CHUNK_COMPARISONS = 1 << 22
_PADDING = np.iinfo(np.uint32).max


def compare_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbor count per `word` and block, along with the first neighbor and its `n`.

    Rows must be sorted by block. A pair counts in a block only if its longer word has the block's
    `length` and the first mismatch falls within the block's range [`low`, `high`).
    """
    for members in rebatch_by_key(batches, "block"):
        lengths = members["length"].to_numpy()
        bounds = [*np.flatnonzero(is_run_start(lengths)), len(lengths)]
        for start, end in zip(bounds, bounds[1:]):
            yield from _find_near_words(
                members[start:end], int(lengths[start])
            ).to_batches()


def _find_near_words(members: pa.Table, length: int) -> pa.Table:
    block, low, high = (members[name].to_numpy() for name in ("block", "low", "high"))
    forwards, backwards = _to_code_points(members["word"], length)
    is_full_length = forwards[:, -1] != _PADDING
    sentinel = len(members)
    counts = np.zeros(len(members), np.int64)
    nearest = np.full(len(members), sentinel)
    for left, right in _iter_tile_pairs(is_run_start(block, low, high), length):
        prefix_len = (forwards[left][:, :, None] == forwards[right][:, None]).argmin(
            axis=-1
        )
        suffix_len = (backwards[left][:, :, None] == backwards[right][:, None]).argmin(
            axis=-1
        )
        left_index = left[:, :, None]
        right_index = right[:, None]
        is_match = (prefix_len + suffix_len >= length - 1) & (
            is_full_length[left_index] | is_full_length[right_index]
        )
        is_match &= (low[left_index] <= prefix_len) & (prefix_len < high[left_index])
        is_match &= (left_index != right_index) & (left_index >= 0) & (right_index >= 0)
        np.add.at(counts, left, is_match.sum(axis=-1))
        np.minimum.at(
            nearest, left, np.where(is_match, right_index, sentinel).min(axis=-1)
        )
    matched = members.filter(counts > 0)
    first_neighbors = members.take(nearest[counts > 0])
    columns = [
        matched["word"],
        counts[counts > 0],
        first_neighbors["word"],
        first_neighbors["n"],
    ]
    return pa.table(columns, ["word", "n_near", "nearest", "nearest_n"])


def _to_code_points(
    words: pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward and reversed code point matrices with one padded row per word."""
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    word_lengths = pc.utf8_length(words).to_numpy()
    offsets = lengths_to_offsets(word_lengths)[:, None]
    columns = np.arange(length)
    return tuple(
        np.where(
            columns < word_lengths[:, None],
            code_points.take(indices, mode="clip"),
            _PADDING,
        )
        for indices in (offsets[:-1] + columns, offsets[1:] - 1 - columns)
    )


def _iter_tile_pairs(
    is_block_start: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all tile pairs per block. A tile is a row of member indices padded with -1.

    Most blocks fit in a single small tile, so tiles of similar size are batched together.
    """
    max_tile_size = max(math.isqrt(_CHUNK_COMPARISONS // length), 1)
    starts = np.flatnonzero(is_block_start)
    sizes = np.diff(starts, append=len(is_block_start))
    tile_counts = -(-sizes // max_tile_size)
    block = np.repeat(np.arange(len(starts)), tile_counts**2)
    pair_sides = np.divmod(
        concat_ranges(np.zeros_like(tile_counts), tile_counts**2), tile_counts[block]
    )
    widths = np.minimum(-(-sizes // 4) * 4, max_tile_size)[block]
    for width in np.unique(widths).tolist():
        pair_indices = np.flatnonzero(widths == width)
        batch_size = max(max_tile_size**2 // width**2, 1)
        for batch in np.split(
            pair_indices, range(batch_size, len(pair_indices), batch_size)
        ):
            start, size = starts[block[batch], None], sizes[block[batch], None]
            offsets = (
                side[batch, None] * max_tile_size + np.arange(width)
                for side in pair_sides
            )
            yield tuple(
                np.where(offset < size, start + offset, -1) for offset in offsets
            )
