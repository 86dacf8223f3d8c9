"""Byte-pair merging using a priority queue whose cost per step is independent of input length."""

from collections.abc import Sequence

import numpy as np

from shareledger.llm.arrays import Lists, lengths_to_offsets

_WORD_SHIFT = 6
_WORD_MASK = (1 << _WORD_SHIFT) - 1


class RankQueue:
    """A bucket queue of positions keyed by rank, indexed by a hierarchy of 64-bit bitmaps.

    A set bit marks a non-empty bucket at the lowest level, and a nonzero word of the level below at
    higher levels. Following the lowest set bit at each level finds the minimum rank.
    """

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = (size + _WORD_MASK) >> _WORD_SHIFT
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank with all its positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = (rank << _WORD_SHIFT) + (word & -word).bit_length() - 1
        return rank, np.concatenate(self._close(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for level in self._levels:
            level[rank >> _WORD_SHIFT] |= 1 << (rank & _WORD_MASK)
            rank >>= _WORD_SHIFT

    def _close(self, rank: int) -> list[np.ndarray]:
        bucket = self._buckets.pop(rank)
        for level in self._levels:
            level[rank >> _WORD_SHIFT] ^= 1 << (rank & _WORD_MASK)
            rank >>= _WORD_SHIFT
            if level[rank]:
                break
        return bucket


class PairMerger:
    """Applies BPE by repeatedly merging the leftmost lowest-ranked token pair in each piece.

    All pieces share one queue and one linked list of tokens, with separators around each piece.
    Each step therefore merges all pairs of a given rank, whether across many words or within one
    very long word. The queue uses lazy deletion: pairs invalidated by a merge stay queued and are
    skipped when popped.
    """

    def __init__(self, ranks: dict[bytes, int]):
        # The sentinel serves as both the separator token and the "cannot merge" rank.
        self._none = sentinel = max(ranks.values()) + 1
        self._byte_tokens = np.array(
            [ranks.get(bytes([byte]), sentinel) for byte in range(256)]
        )
        pairs = [
            (ranks[token[:split]] * (sentinel + 1) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            [*sorted(pairs), ((sentinel + 1) ** 2, sentinel)]
        ).T.copy()

    def merge(self, pieces: Sequence[bytes]) -> Lists:
        """Return the token IDs for each piece."""
        sentinel = self._none
        offsets = lengths_to_offsets([len(piece) for piece in pieces])
        tokens = np.insert(
            self._byte_tokens[np.frombuffer(b"".join(pieces), np.uint8)],
            offsets,
            sentinel,
        )
        next_pos = np.arange(1, len(tokens) + 1)
        prev_pos = np.arange(-1, len(tokens) - 1)
        pair_rank = np.full(len(tokens), sentinel)
        queue = RankQueue(sentinel)
        separators = offsets + np.arange(len(offsets))

        def enqueue_pairs(starts: np.ndarray) -> None:
            pair_rank[starts] = ranks = self._rank_of(
                tokens[starts], tokens[next_pos[starts]]
            )
            mergeable = ranks < sentinel
            queue.push(ranks[mergeable], starts[mergeable])

        enqueue_pairs(np.arange(len(tokens) - 1))
        while queue:
            rank, starts = queue.pop()
            starts = starts[pair_rank[starts] == rank]
            if not len(starts):
                continue
            if len(starts) > 1:
                starts.sort()
                piece_ids = separators.searchsorted(starts)
                if (piece_ids[1:] == piece_ids[:-1]).any():
                    starts, deferred = self._in_order(
                        rank, starts, piece_ids, tokens, next_pos, prev_pos
                    )
                    queue.push(pair_rank[deferred], deferred)
            removed = next_pos[starts]
            next_pos[starts] = successors = next_pos[removed]
            prev_pos[successors] = starts
            tokens[starts], tokens[removed], pair_rank[removed] = (
                rank,
                sentinel,
                sentinel,
            )
            # Mark merged tokens with -1 so one that precedes another is not enqueued twice.
            predecessors, pair_rank[starts] = prev_pos[starts], -1
            enqueue_pairs(
                np.concatenate([starts, predecessors[pair_rank[predecessors] >= 0]])
            )
        token_positions = np.flatnonzero(tokens < sentinel)
        return Lists(tokens[token_positions], token_positions.searchsorted(separators))

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = left * (self._none + 1) + right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self._none
        )

    def _in_order(
        self,
        rank: int,
        starts: np.ndarray,
        piece_ids: np.ndarray,
        tokens: np.ndarray,
        next_pos: np.ndarray,
        prev_pos: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split pairs into those to merge now and those to defer, preserving left-to-right order.

        When pairs overlap, as in "aaa", every other pair is merged. A merge that creates a
        lower-ranked pair defers the remaining merges in its piece.
        """
        indices = np.arange(len(starts))
        overlaps = np.concatenate([[False], next_pos[starts[:-1]] == starts[1:]])
        selected = (indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0
        starts, piece_ids, skipped = (
            starts[selected],
            piece_ids[selected],
            starts[~selected],
        )
        successors = next_pos[next_pos[starts]]
        left = tokens[prev_pos[starts]]
        left[1:][successors[:-1] == starts[1:]] = rank
        preempts = self._rank_of(left, rank) < rank
        preempts |= self._rank_of(rank, tokens[successors]) < rank
        is_deferred = (
            np.concatenate([[0], np.maximum.accumulate(piece_ids * preempts)[:-1]])
            == piece_ids
        )
        return starts[~is_deferred], np.concatenate([starts[is_deferred], skipped])
