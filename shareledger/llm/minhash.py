"""MinHash signatures, LSH banding and a sequential test for pruning candidate pairs.

The probability that two sets share a min-hash equals their Jaccard similarity. The signatures of a
candidate pair are compared a batch at a time, and after each batch the cumulative matches give a
beta posterior over the match rate. The pair is pruned once the posterior probability of reaching
the threshold is too low (Satuluri and Parthasarathy, VLDB 2012).
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shareledger.llm.arrays import Lists, lengths_to_offsets, mix64
from shareledger.llm.shingles import fingerprints, shingle_sets

BATCH_HASHES = 32
_MIN_BATCHES = 4
# Signatures store one byte per min-hash, so different min-hashes collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
# Use the largest band size at which a pair at the threshold still matches this fraction of bands.
_BAND_AGREEMENT = 0.25
_MAX_BAND_SIZE = 16


@dataclass(frozen=True)
class Scheme:
    """MinHash LSH parameters for finding sets with Jaccard similarity of at least `percent`.

    Attributes:
        band_rows: The number of min-hashes per band.
        least_matches: The minimum cumulative matches to remain a candidate after each batch.
    """

    percent: int
    band_rows: int
    least_matches: tuple[int, ...]

    @classmethod
    def for_threshold(cls, percent: int, miss_probability: float) -> "Scheme":
        """Build a scheme whose false negative rate at the threshold is at most `miss_probability`.

        Half of the error budget goes to banding, and half is split across the test's batches.
        """
        if not (0 < percent <= 100 and 0 < miss_probability < 1):
            raise ValueError(
                "percent must be from 1 to 100, and miss_probability between 0 and 1"
            )
        similarity = min(percent, 99) / 100
        error_budget = miss_probability / 2
        band_rows = int(
            np.clip(math.log(_BAND_AGREEMENT, similarity), 1, _MAX_BAND_SIZE)
        )
        n_bands = math.ceil(math.log(error_budget, 1 - similarity**band_rows))
        n_batches = max(math.ceil(band_rows * n_bands / BATCH_HASHES), _MIN_BATCHES)
        match_rate = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        # For a pair at the threshold, P(posterior < cutoff) is at most cutoff / (1 - match_rate).
        cutoff = error_budget / n_batches * (1 - match_rate)
        min_matches = [
            sum(
                prob < cutoff
                for prob in posterior_above(match_rate, batch * BATCH_HASHES)
            )
            for batch in range(1, n_batches + 1)
        ]
        return cls(percent, band_rows, tuple(min_matches))

    @property
    def hashes(self) -> int:
        return len(self.least_matches) * BATCH_HASHES

    def sketch(self, text: Column, width: int) -> Column:
        """Return a struct of the shingle set's `size`, `fingerprint`, `signature` and `buckets`."""

        def sketch_batch(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, width)
            min_hashes = self.min_hashes(sets)
            signatures = pa.array(map(bytes, self.signatures(min_hashes)), pa.binary())
            fields = [
                sets.lengths,
                fingerprints(sets),
                signatures,
                self.buckets(min_hashes).to_arrow(),
            ]
            names = ["size", "fingerprint", "signature", "buckets"]
            return pa.StructArray.from_arrays(fields, names)

        schema = "size long, fingerprint binary, signature binary, buckets array<long>"
        return F.arrow_udf(sketch_batch, schema)(text)

    def min_hashes(self, sets: Lists) -> np.ndarray:
        """Compute min-hashes, a row per hash function and a column per set (zeros if empty)."""
        odd_hashes = _high_32_bits(mix64(sets.values)) | 1
        multipliers = _high_32_bits(mix64(mix64(np.arange(1, self.hashes + 1)))) | 1
        non_empty = np.flatnonzero(sets.lengths)
        min_hashes = np.zeros((self.hashes, len(sets)), np.uint32)
        permuted = np.empty_like(odd_hashes)
        for row, multiplier in zip(min_hashes, multipliers):
            np.multiply(odd_hashes, multiplier, out=permuted)
            row[non_empty] = np.minimum.reduceat(permuted, sets.offsets[non_empty])
        return min_hashes

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one signature row per set, with one byte per min-hash."""
        return _high_32_bits(mix64(min_hashes)).T.astype(np.uint8, order="C")

    def buckets(self, min_hashes: np.ndarray) -> Lists:
        """Return each set's LSH bucket keys: a 64-bit hash of each band and its band number."""
        n_bands = self.hashes // self.band_rows
        n_sets = min_hashes.shape[1]
        keys = np.arange(1, n_bands + 1, dtype=np.uint64)[:, None]
        for row in range(self.band_rows):
            keys = mix64(keys) + min_hashes[row * n_bands : (row + 1) * n_bands]
        return Lists(
            keys.T.ravel().view(np.int64), lengths_to_offsets(np.full(n_sets, n_bands))
        )

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of row indices into `signatures` that pass every batch of the test."""
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, len(self.least_matches)), self.least_matches
        ):
            matches += (batch[left] == batch[right]).sum(axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def posterior_above(rate: float, n_compared: int) -> list[float]:
    """Return P(true match rate >= `rate`) for each match count from 0 to `n_compared`.

    Under a uniform prior, this beta posterior tail is a binomial CDF with `n_compared + 1` trials.
    """
    trials = n_compared + 1

    def binomial_pmf(matches: int) -> float:
        misses = trials - matches
        log_comb = math.log(math.comb(trials, matches))
        return math.exp(
            log_comb + matches * math.log(rate) + misses * math.log1p(-rate)
        )

    return list(accumulate(map(binomial_pmf, range(trials))))


def _high_32_bits(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(32)).astype(np.uint32)
