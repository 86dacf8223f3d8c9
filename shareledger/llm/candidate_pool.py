"""Prune and verify the LSH candidate pairs among the sets in one task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from shareledger.llm.arrays import Lists, factorize, union_components
from shareledger.llm.minhash import Scheme

# Number of 64-bit words processed per verification step, which bounds memory use.
_CHUNK_WORDS = 1 << 20


class CandidatePool:
    """Rows of `holder`, `label`, `signature` and LSH `buckets`, possibly several per holder.

    Two holders are a candidate pair if they share a bucket and have different component labels.
    """

    def __init__(self, members: pa.Table, scheme: Scheme):
        self._members, self._scheme = members, scheme
        _, first_indices, self._set_of = np.unique(
            members["holder"].to_numpy(), True, True
        )
        self._sets = members.take(first_indices)
        signatures = np.frombuffer(
            b"".join(self._sets["signature"].to_pylist()), np.uint8
        )
        self._signatures = signatures.reshape(len(first_indices), -1)
        self._labels = self._sets["label"].to_numpy()

    def plausible(self) -> pa.Table:
        """Return the rows of holders with at least one candidate that passes signature pruning."""
        has_candidate = np.zeros(len(self._sets), bool)

        def needs_check(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (self._labels[left] != self._labels[right]) & ~(
                has_candidate[left] & has_candidate[right]
            )

        for left, right in self._survivors(needs_check):
            has_candidate[left] = has_candidate[right] = True
        return self._members.filter(has_candidate[self._set_of])

    def connections(self) -> pa.Table:
        """Return label edges with the same connectivity as all verified pairs. Requires `shingles`."""
        shingles = Lists.of(self._sets["shingles"])
        sizes = shingles.lengths
        bitsets = _build_shingle_bitsets(shingles)
        labels, label_indices = np.unique(self._labels, return_inverse=True)
        roots = np.arange(len(labels))

        def is_disconnected(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return roots[label_indices[left]] != roots[label_indices[right]]

        for left, right in self._survivors(is_disconnected):
            overlap = _count_overlaps(bitsets, left, right)
            is_match = 100 * overlap >= self._scheme.percent * (
                sizes[left] + sizes[right] - overlap
            )
            roots = union_components(
                roots, label_indices[left[is_match]], label_indices[right[is_match]]
            )
        return pa.table({"source": labels, "target": labels[roots]}).filter(
            labels != labels[roots]
        )

    def _survivors(
        self, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidates that pass `predicate` and signature pruning, each pair once.

        Pairs are generated by increasing distance within a bucket. A near-duplicate cluster is
        therefore connected by the first batches, and `predicate` filters out its remaining pairs.
        """
        bucket_lists = Lists.of(self._members["buckets"])
        member = self._set_of[bucket_lists.owners]
        order = np.lexsort((member, bucket_lists.values))
        member = member[order]
        bucket = bucket_lists.values[order]
        remaining_in_bucket = (
            np.searchsorted(bucket, bucket, "right") - np.arange(len(bucket)) - 1
        )
        num_sets = len(self._sets)
        entries = np.arange(len(bucket))
        seen = np.zeros(num_sets * num_sets, bool)
        for distance in range(1, remaining_in_bucket.max() + 1):
            entries = entries[remaining_in_bucket[entries] >= distance]
            left = member[entries]
            right = member[entries + distance]
            pairs = (left * num_sets + right)[predicate(left, right)]
            if len(pairs := np.unique(pairs[~seen[pairs]])):
                seen[pairs] = True
                yield self._scheme.prune(self._signatures, *np.divmod(pairs, num_sets))


def _build_shingle_bitsets(sets: Lists) -> np.ndarray:
    """Build one bitset per set, with a bit for each shingle that occurs in at least two sets."""
    codes = factorize(sets.values)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    word, bit = np.divmod((np.cumsum(is_shared) - 1)[codes[shared_mask]], 64)
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    flat_indices = sets.owners[shared_mask] * bitsets.shape[1] + word
    np.add.at(bitsets.reshape(-1), flat_indices, np.uint64(1) << bit.astype(np.uint64))
    return bitsets


def _count_overlaps(
    bitsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    overlaps = np.zeros(len(left), np.int64)
    chunk_size = _CHUNK_WORDS // bitsets.shape[1] + 1
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(left), chunk_size)
    ):
        overlaps[chunk] = np.bitwise_count(
            bitsets[left[chunk]] & bitsets[right[chunk]]
        ).sum(axis=1)
    return overlaps
