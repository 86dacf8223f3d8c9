"""An R-tree over count vectors that finds candidates for set similarity search.

A set's tokens are hashed into buckets, and the bucket counts form its vector. The overlap of two
sets is at most the sum of their vectors' element-wise minima. The same sum with a node's upper
corner bounds the overlap with every set in its subtree (Zhang et al., ICDE 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shareledger.llm.arrays import Lists, mix64

_FANOUT = 8
_FEWEST_GROUPS, _MOST_GROUPS = 16, 512
# Number of coordinates compared per search step, which bounds memory use.
_CHUNK_COORDINATES = 1 << 22


def meets_jaccard_threshold(percent: int, overlap, size, other_size):
    """Return whether the sizes and overlap give a Jaccard similarity of at least `percent`."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def build_count_vectors(sets: Lists) -> np.ndarray:
    """Build one count vector per set, with about as many buckets as the average set has tokens."""
    num_buckets = int(
        np.clip(len(sets.values) // len(sets), _FEWEST_GROUPS, _MOST_GROUPS)
    )
    bucket = (mix64(sets.values) % np.uint64(num_buckets)).astype(np.int64)
    counts = np.bincount(
        sets.owners * num_buckets + bucket, minlength=len(sets) * num_buckets
    )
    return counts.astype(np.min_scalar_type(counts.max())).reshape(
        len(sets), num_buckets
    )


class _Level(NamedTuple):
    """One tree level: the upper corner, set size range and highest set index of each subtree."""

    corner: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    last_label: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.corner), _FANOUT)
        reducers = (np.maximum, np.minimum, np.maximum, np.maximum)
        return _Level(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )


@dataclass(frozen=True)
class CountTree:
    """A bulk-loaded R-tree over some of the sets described by `counts` and `sizes`.

    A set's size may exceed the sum of its counts, which can omit tokens known to be unique to it.
    """

    counts: np.ndarray
    sizes: np.ndarray
    levels: list[_Level]

    @classmethod
    def over(
        cls, members: np.ndarray, counts: np.ndarray, sizes: np.ndarray
    ) -> "CountTree":
        order = _sort_into_tiles(members, counts, sizes)
        levels = [_Level(counts[order], sizes[order], sizes[order], order)]
        while len(levels[-1].corner) > 1:
            levels.append(levels[-1].parents())
        return cls(counts, sizes, levels)

    def search(
        self, probes: np.ndarray, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, member) index pairs with member > probe that pass the bound."""
        chunk_size = _CHUNK_COORDINATES // (self.counts.shape[1] * _FANOUT)
        stack = [(len(self.levels) - 1, probes, np.zeros_like(probes))]
        while stack:
            height, probe, node = stack.pop()
            is_candidate = self._may_reach(self.levels[height], probe, node, percent)
            probe = probe[is_candidate]
            node = node[is_candidate]
            if height == 0:
                yield probe, self.levels[0].last_label[node]
                continue
            for start in range(0, len(probe), chunk_size):
                children = (
                    node[start : start + chunk_size, None] * _FANOUT
                    + np.arange(_FANOUT)
                ).ravel()
                exists = children < len(self.levels[height - 1].corner)
                child_probes = np.repeat(probe[start : start + chunk_size], _FANOUT)
                stack.append((height - 1, child_probes[exists], children[exists]))

    def _may_reach(
        self, level: _Level, probe: np.ndarray, node: np.ndarray, percent: int
    ) -> np.ndarray:
        minima_sum = np.minimum(self.counts[probe], level.corner[node]).sum(
            axis=1, dtype=np.uint32
        )
        max_overlap = np.minimum(minima_sum, level.largest[node])
        best_size = np.maximum(level.smallest[node], max_overlap)
        has_higher_index = level.last_label[node] > probe
        return has_higher_index & meets_jaccard_threshold(
            percent, max_overlap, self.sizes[probe], best_size
        )


def _sort_into_tiles(
    members: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Order members into subtrees by recursively partitioning along the highest-variance axis."""
    if len(members) <= _FANOUT:
        return members
    points = np.column_stack([sizes[members], counts[members]])
    members = members[np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")]
    capacity = _FANOUT
    while capacity * _FANOUT < len(members):
        capacity *= _FANOUT
    partitions = [
        members[start : start + capacity] for start in range(0, len(members), capacity)
    ]
    return np.concatenate(
        [_sort_into_tiles(partition, counts, sizes) for partition in partitions]
    )
