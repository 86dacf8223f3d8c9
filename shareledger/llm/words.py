"""Tokenize batches of texts into words by splitting on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shareledger.llm.arrays import factorize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count words using Spark built-in functions. Return 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, dictionary-encoded as `codes` into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    text_of: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            encoded.dictionary, codes[is_word].astype(np.int64), text_indices, counts
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.codes)
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        totals = np.zeros(len(self.counts), np.result_type(word_values.dtype, np.int64))
        has_words = self.counts > 0
        starts = (np.cumsum(self.counts) - self.counts)[has_words]
        totals[has_words] = np.add.reduceat(word_values, starts, dtype=totals.dtype)
        return totals

    def in_repeated_window(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that repeats within the same text."""
        starts = np.flatnonzero(self.remaining() >= ngram_size)
        ngram_ids = self.text_of[starts]
        for offset in range(ngram_size):
            ngram_ids = factorize(
                ngram_ids * len(self.vocabulary) + self.codes[starts + offset]
            )
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        is_covered = np.zeros(len(self.codes), bool)
        for offset in range(ngram_size):
            is_covered[starts + offset] = True
        return is_covered
