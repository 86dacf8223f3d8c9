"""Task-level Jaccard similarity join: find matching sets within one tile or between two tiles."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from shareledger.llm.arrays import (
    Lists,
    factorize,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    union_components,
)
from shareledger.llm.count_tree import (
    CountTree,
    build_count_vectors,
    meets_jaccard_threshold,
)

_Pairs = tuple[np.ndarray, np.ndarray]


class Tiles:
    """The shingle sets in one or two tiles of a block, identified by document ID (`holder`)."""

    def __init__(self, members: pa.Table, percent: int):
        self._members = members.sort_by(
            [("tile", "ascending"), ("holder", "ascending")]
        )
        self._percent = percent
        tile_ids, self._holders, self._sizes = (
            self._members[name].to_numpy() for name in ("tile", "holder", "size")
        )
        self._first, self._second = (
            np.flatnonzero(tile_ids == tile_ids[i]) for i in (0, -1)
        )
        shingles = Lists.of(self._members["shingles"])
        self._counts = build_count_vectors(shingles)
        self._shingles = _to_dense_codes(shingles)
        self._roots = np.arange(len(tile_ids))

    def pairs(self) -> pa.Table:
        """Return each matching pair (`holder`, `other`) with its intersection size (`overlap`)."""
        matches = [np.empty((3, 0), np.int64)]
        for (left, right), overlap in self._links_of_this_block():
            matches.append(
                np.stack([self._holders[left], self._holders[right], overlap])
            )
        return pa.table(
            list(np.concatenate(matches, axis=1)), ["holder", "other", "overlap"]
        )

    def link_counts(self) -> pa.Table:
        """Return each matched `holder` with the sum of `copies` over the sets it matches."""
        copies = self._members["copies"].to_numpy()
        match_counts = np.zeros_like(self._holders)
        for (left, right), _ in self._links_of_this_block():
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
        return pa.table({"holder": self._holders, "copies": match_counts}).filter(
            match_counts > 0
        )

    def components(self) -> pa.Table:
        """Map each non-root `holder` to its connected component's `root`, using cross-tile edges."""
        self._connect(self._first, self._second)
        return self._with_roots().filter(self._holders != self._holders[self._roots])

    def components_around_core(self) -> pa.Table:
        """Return connected components over all edges, with an `in_core` flag.

        The core is everything connected to the largest component of tile 0. That component depends
        only on tile 0, so the core is also connected across tasks.
        """
        self._connect(self._first, self._first)
        core_root = np.bincount(self._roots).argmax()
        if self._second[0]:
            self._connect(self._first, self._second)
            self._connect(self._second, self._second)
        has_first_tile = self._members["tile"][0].as_py() == 0
        in_core = pa.array((self._roots == self._roots[core_root]) & has_first_tile)
        components = self._with_roots().append_column("block", self._members["block"])
        has_match = np.bincount(self._roots)[self._roots] > 1
        return components.append_column("in_core", in_core).filter(has_match)

    def _with_roots(self) -> pa.Table:
        return pa.table({"holder": self._holders, "root": self._holders[self._roots]})

    def _connect(self, probe_idx: np.ndarray, build_idx: np.ndarray) -> None:
        def in_different_components(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self._roots[left] != self._roots[right]

        for pairs, _ in self._links(probe_idx, build_idx, in_different_components):
            self._roots = union_components(self._roots, *pairs)

    def _links_of_this_block(self) -> Iterator[tuple[_Pairs, np.ndarray]]:
        """Return matches that share no earlier block, which deduplicates pairs across blocks."""
        earlier_blocks = _to_dense_codes(Lists.of(self._members["earlier_blocks"]))
        return self._links(
            self._first,
            self._second,
            lambda *pair: _intersection_sizes(earlier_blocks, *pair) == 0,
        )

    def _links(
        self,
        probe_idx: np.ndarray,
        build_idx: np.ndarray,
        predicate: Callable[..., np.ndarray],
    ) -> Iterator[tuple[_Pairs, np.ndarray]]:
        """Yield batches of matching pairs with their intersection sizes.

        Candidates from the count tree are filtered by `predicate`, then by the Jaccard threshold.
        """
        tree = CountTree.over(build_idx, self._counts, self._sizes)
        for left, right in tree.search(probe_idx, self._percent):
            mask = predicate(left, right)
            left, right = left[mask], right[mask]
            overlap = _intersection_sizes(self._shingles, left, right)
            is_match = meets_jaccard_threshold(
                self._percent, overlap, self._sizes[left], self._sizes[right]
            )
            yield (left[is_match], right[is_match]), overlap[is_match]


def _to_dense_codes(sets: Lists) -> Lists:
    return Lists(factorize(sets.values), sets.offsets)


def _intersection_sizes(sets: Lists, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact intersection size for each pair of sets of dense integer codes."""
    overlaps = np.zeros(len(left), np.int64)
    lengths = sets.lengths
    in_left_set = np.zeros(len(sets.values), bool)
    run_bounds = [*np.flatnonzero(is_run_start(left)), len(left)]
    for start, end in zip(run_bounds, run_bounds[1:]):
        left_set = sets[left[start]]
        right_idx = right[start:end]
        if len(left_set):
            in_left_set[left_set] = True
            cumulative_hits = lengths_to_offsets(
                in_left_set[
                    sets.values[
                        concat_ranges(sets.offsets[right_idx], lengths[right_idx])
                    ]
                ]
            )
            overlaps[start:end] = np.diff(
                cumulative_hits[lengths_to_offsets(lengths[right_idx])]
            )
            in_left_set[left_set] = False
    return overlaps
