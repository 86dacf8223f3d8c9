"""Detect periodic runs (exact consecutive repetitions) in text, such as model generation loops.

A run with period q matches itself at offset q for at least q words. If the text is divided into
blocks of q/4 to q/2 words, that match contains a complete block. For each power-of-two block size,
exact convolution finds every block's occurrences in the window that follows it, and each match is
then extended in both directions. A text of n words takes O(n log^2 n) time in the worst case.

Texts are processed within their input partitions, so no shuffle is needed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.llm import ntt
from shareledger.llm.arrays import (
    factorize,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from shareledger.llm.frames import configure_session, sanitize_text
from shareledger.llm.words import Words

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
# Number of window values transformed per chunk, sized to fit in the CPU cache.
_CHUNK_VALUES = 1 << 16


class _Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, selection: np.ndarray) -> "_Runs":
        return _Runs(*(field[selection] for field in self))


def find_runs(
    documents: DataFrame,
    *,
    text: str = "text",
    min_length: int = 12,
    into: str = "repetition"
) -> DataFrame:
    """Add a struct column `into` containing each text's periodic `runs` and `collapsed` text.

    Words are split on ASCII whitespace, indexed from 0 and compared without normalization. A run is
    a span of at least `min_length` words that covers its smallest `period` at least twice and
    cannot be extended in either direction. Runs may overlap and are sorted by `start`, then period.
    The collapsed text drops each run's words after its first period and joins the remaining words
    with single spaces.

    Null or empty text yields no runs and an empty collapsed string. Long texts are not truncated.
    Rows are processed independently, so duplicates get the same result and empty input gives empty
    output. An existing `into` column is replaced; all other columns pass through, including nulls.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")
    configure_session(documents.sparkSession)

    def search_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        runs = _find_batch_runs(words, min_length)
        fields = [_runs_to_list_array(words, runs), _collapse_runs(words, runs)]
        return pa.StructArray.from_arrays(fields, ["runs", "collapsed"])

    return documents.withColumn(
        into, F.arrow_udf(search_batch, _RESULT_SCHEMA)(sanitize_text(text))
    )


def _find_batch_runs(words: Words, min_length: int) -> _Runs:
    """Return a batch's runs, sorted by start and period, with batch-relative word positions."""
    # Every run matches its shifted copy for at least this many words, so each of its words is in a
    # repeated window of that width. This prefilter discards most words in ordinary prose.
    min_match = (min_length + 1) // 2
    positions = np.flatnonzero(words.in_repeated_window(min_match))
    is_start = is_run_start(
        words.text_of[positions], positions - np.arange(len(positions))
    )
    segments = _CandidateSegments(words.codes[positions], is_start, min_length)

    runs = _Runs(*np.empty((3, 0), np.int64))
    block_size = 1 << (min_match + 1).bit_length() - 2
    min_period = 1
    while 2 * min_period <= segments.lengths.max(initial=0):
        periods = range(min_period, 4 * block_size - 1)
        new_runs = segments.runs_with(block_size, periods, runs)
        runs = _deduplicate_runs(_Runs(*map(np.append, runs, new_runs)))
        block_size = 2 * block_size
        min_period = periods.stop
    runs = runs.take(np.lexsort((runs.period, runs.start)))
    return _Runs(positions[runs.start], positions[runs.end - 1] + 1, runs.period)


class _CandidateSegments:
    """Concatenated word segments that may contain runs. `is_start` marks where each one begins."""

    def __init__(self, codes: np.ndarray, is_start: np.ndarray, min_length: int):
        self._min_length = min_length
        self._starts = np.flatnonzero(is_start)
        self.lengths = np.diff(self._starts, append=len(codes))
        # Re-encode each segment's words starting from 1 to keep the squared differences small.
        word_ids = factorize(np.cumsum(is_start) * (codes.max(initial=0) + 1) + codes)
        self._codes = word_ids - np.repeat(word_ids[self._starts], self.lengths) + 1

    def runs_with(self, block_size: int, periods: range, known: _Runs) -> _Runs:
        """Find all spans with a period in `periods`, given the `known` runs of smaller periods."""
        is_long_enough = self.lengths >= max(2 * periods.start, self._min_length)
        counts = is_long_enough * ((self.lengths - periods.start) // block_size)
        segment_starts = np.repeat(self._starts, counts)
        segment_ends = segment_starts + np.repeat(self.lengths, counts)
        starts = segment_starts + block_size * concat_ranges(
            np.zeros_like(counts), counts
        )
        matches = self._recurrences(starts, segment_ends, block_size, periods)

        # Merge adjacent blocks that match at the same offset into a single seed.
        merged = matches[:, :-1] & matches[:, 1:] & (np.diff(starts) == block_size)
        period_idx, first = np.nonzero(matches & ~np.pad(merged, ((0, 0), (1, 0))))
        last = np.nonzero(matches & ~np.pad(merged, ((0, 0), (0, 1))))[1]
        period = period_idx + periods.start
        low = starts[first]
        high = starts[last] + block_size

        runs = known.take(
            (2 * known.period <= block_size) & (known.end - known.start >= block_size)
        )
        low -= _known_periodic_extension(runs, low, block_size, period)[0]
        high += _known_periodic_extension(runs, high - block_size, block_size, period)[
            1
        ]
        low -= self._agreement(low - 1, period, low - segment_starts[first], -1)
        high += self._agreement(high, period, segment_ends[last] - period - high, 1)
        spans = _Runs(low, high + period, period)
        return spans.take(
            spans.end - spans.start >= np.maximum(2 * period, self._min_length)
        )

    def _recurrences(
        self,
        starts: np.ndarray,
        segment_ends: np.ndarray,
        block_size: int,
        periods: range,
    ) -> np.ndarray:
        """Return a (period, block) mask of whether each block repeats at each offset."""
        width = 1 << (len(periods) + block_size - 2).bit_length()
        matches = np.zeros((len(periods), len(starts)), bool)
        step = max(_CHUNK_VALUES // width, 1)
        for chunk in (
            slice(offset, offset + step) for offset in range(0, len(starts), step)
        ):
            blocks = self._codes[starts[chunk] + np.arange(block_size)[:, None]]
            positions = starts[chunk] + periods.start + np.arange(width)[:, None]
            windows = self._codes.take(positions, mode="clip") * (
                positions < segment_ends[chunk]
            )
            matches[:, chunk] = ntt.find_occurrences(blocks, windows)[: len(periods)]
        return matches

    def _agreement(
        self, starts: np.ndarray, period: np.ndarray, limits: np.ndarray, direction: int
    ) -> np.ndarray:
        """Count consecutive words from `starts` that match one period later, up to `limits`."""
        match_lengths = np.zeros_like(starts)
        active = np.flatnonzero(limits > 0)
        width = 2
        while len(active):
            offsets = match_lengths[active, None] + np.arange(width)
            left = starts[active, None] + direction * offsets
            right = left + period[active, None]
            matches = self._codes.take(left, mode="clip") == self._codes.take(
                right, mode="clip"
            )
            matches &= offsets < limits[active, None]
            all_match = matches.all(axis=1)
            match_lengths[active] += np.where(all_match, width, matches.argmin(axis=1))
            active, width = active[all_match], 2 * width
        return match_lengths


def _known_periodic_extension(
    runs: _Runs, starts: np.ndarray, block_size: int, offset: np.ndarray
) -> np.ndarray:
    """Return how far each block match is known to extend left and right, from enclosing `runs`.

    A block with a short period matches at many offsets, and comparing words for each would take
    quadratic time. The runs enclosing the two blocks are guaranteed to match until either ends.
    """
    if not len(runs.start):
        return np.zeros((2, len(starts)), np.int64)

    def get_margins(start: np.ndarray) -> np.ndarray:
        run_idx = np.maximum(np.searchsorted(runs.start, start, "right") - 1, 0)
        margins = np.stack(
            [start - runs.start[run_idx], runs.end[run_idx] - start - block_size]
        )
        return margins * (margins >= 0).all(axis=0)

    return np.minimum(get_margins(starts), get_margins(starts + offset))


def _deduplicate_runs(runs: _Runs) -> _Runs:
    """Sort by start and keep each span's smallest period, since multiples of it also match."""
    sorted_runs = runs.take(np.lexsort((runs.period, runs.end, runs.start)))
    return sorted_runs.take(is_run_start(sorted_runs.start, sorted_runs.end))


def _runs_to_list_array(words: Words, runs: _Runs) -> pa.Array:
    offsets = lengths_to_offsets(words.counts)
    fields = [
        runs.start - offsets[words.text_of[runs.start]],
        runs.end - runs.start,
        runs.period,
    ]
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(runs.start, offsets), pa.int32()),
        pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
    )


def _collapse_runs(words: Words, runs: _Runs) -> pa.Array:
    start_counts, end_counts = (
        np.bincount(boundary, minlength=len(words.codes) + 1)
        for boundary in (runs.start + runs.period, runs.end)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    offsets = pa.array(lengths_to_offsets(words.total(keep_mask)), pa.int32())
    remaining = pa.ListArray.from_arrays(
        offsets, words.vocabulary.take(words.codes[keep_mask])
    )
    return pc.binary_join(remaining, pa.scalar(" ", words.vocabulary.type))
