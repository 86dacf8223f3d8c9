"""Word shingling, with each shingle represented by a 64-bit hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shareledger.llm.arrays import Lists, lengths_to_offsets, is_run_start, mix64
from shareledger.llm.words import Words


def shingle_sets(texts: pa.Array, width: int) -> Lists:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, lowercasing A-Z.

    A text with fewer than `width` words produces one shingle, and one with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = np.concatenate(
        [words.vocabulary_hashes()[words.codes], np.zeros(width, np.uint64)]
    )
    remaining = words.remaining()
    shingles = np.zeros(len(remaining), np.uint64)
    for offset in range(width):
        shingles = mix64(shingles) + word_hashes[offset : offset + len(remaining)] * (
            remaining > offset
        )
    is_shingle_start = (remaining >= width) | is_run_start(words.text_of)
    text_idx = words.text_of[is_shingle_start]
    shingles = shingles[is_shingle_start].view(np.int64)
    for text_shingles in np.split(shingles, np.flatnonzero(is_run_start(text_idx))[1:]):
        text_shingles.sort()
    is_first = is_run_start(text_idx, shingles)
    sizes = np.bincount(text_idx[is_first], minlength=len(texts))
    return Lists(shingles[is_first], lengths_to_offsets(sizes))


def shingle_set(text: Column, width: int) -> Column:
    """Apply `shingle_sets` to a text column as an Arrow UDF."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        return shingle_sets(texts, width).to_arrow()

    return F.arrow_udf(shingle_batch, "array<long>")(text)


def fingerprints(sets: Lists) -> pa.Array:
    """Return a 128-bit hash of each set."""
    return pa.array(
        [xxhash.xxh3_128_digest(sets[i]) for i in range(len(sets))], pa.binary()
    )
