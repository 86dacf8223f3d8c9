"""Heuristic labeling functions and hashed features for batches of text."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shareledger.llm.arrays import factorize, lengths_to_offsets, is_run_start, mix64
from shareledger.llm.label_model import ABSTAIN, BAD, GOOD
from shareledger.llm.words import Words

# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = """
    a and are as at be by for from in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et il la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()
_SENTENCE_ENDS = ".!?。！？।؟"
# Letters and digits map to a shape class by Unicode category. Other characters map to themselves.
_SHAPE_BY_CATEGORY = {"Lu": "A", "Lt": "A", "L": "a", "M": "a", "N": "0"}
_MIN_WORDS_TO_LABEL = 5


class TextBatch:
    """Quality signals for a batch of texts. Word properties are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts)
        vocabulary = self.words.vocabulary
        self._lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
        self._word_of = np.repeat(np.arange(len(vocabulary)), self._lengths)
        utf32_bytes = "".join(vocabulary.to_numpy(zero_copy_only=False)).encode(
            "utf-32-le"
        )
        code_points = pa.array(np.frombuffer(utf32_bytes, "<u4")).dictionary_encode()
        char_classes = np.array(
            [_classify_code_point(code) for code in code_points.dictionary.to_pylist()],
            np.int64,
        )
        self._kinds = char_classes[code_points.indices.to_numpy()]
        self._is_symbol = ~np.isin(
            self._kinds, [ord(shape) for shape in _SHAPE_BY_CATEGORY.values()]
        )

    def symbol_share(self) -> np.ndarray:
        return self._character_share(self._is_symbol)

    def capital_share(self) -> np.ndarray:
        return self._character_share(self._kinds == ord("A"))

    def plain_word_share(self) -> np.ndarray:
        """Return the fraction of words with letters and at most one non-letter, such as a comma."""
        letter_counts = self._per_word(
            (self._kinds == ord("a")) | (self._kinds == ord("A"))
        )
        return self._word_share(
            ((letter_counts > 0) & (self._lengths - letter_counts <= 1))[
                self.words.codes
            ]
        )

    def function_word_share(self) -> np.ndarray:
        is_function_word = pc.is_in(self.words.vocabulary, pa.array(_FUNCTION_WORDS))
        return self._word_share(
            is_function_word.to_numpy(zero_copy_only=False)[self.words.codes]
        )

    def sentence_share(self) -> np.ndarray:
        """Return the fraction of words that end a sentence with a single punctuation mark.

        A word that repeats the previous word does not count as ending a sentence.
        """
        is_terminator = np.isin(self._kinds, [ord(mark) for mark in _SENTENCE_ENDS])
        is_terminator &= ~np.roll(self._is_symbol, 1) & np.roll(
            is_run_start(self._word_of), -1
        )
        return self._word_share(
            (self._per_word(is_terminator) > 0)[self.words.codes] & ~self._stutters
        )

    def repeated_share(self) -> np.ndarray:
        return self._word_share(self._repeated)

    def stutter_share(self) -> np.ndarray:
        return self._word_share(self._stutters)

    def top_word_share(self) -> np.ndarray:
        words = self.words
        text_word_codes = factorize(words.text_of * len(words.vocabulary) + words.codes)
        max_counts = np.zeros(len(words.counts), np.int64)
        np.maximum.at(
            max_counts, words.text_of, np.bincount(text_word_codes)[text_word_codes]
        )
        return (max_counts - 1) / np.maximum(words.counts, 1)

    def hashed_features(self, num_buckets: int) -> list[np.ndarray]:
        """Return three hash buckets per word: its spelling, its shape and its shape bigram.

        A word shape collapses each run of letters or digits to one character, e.g. `Aa,` for
        `Today,`. The bigram pairs it with the shape of the previous word.
        """
        words = self.words
        shapes = self._shapes()[words.codes]
        prev_shapes = np.where(
            is_run_start(words.text_of), np.uint64(0), np.roll(shapes, 1)
        )
        features = [
            words.vocabulary_hashes()[words.codes],
            shapes + self._stutters + self._repeated * np.uint64(2),
            mix64(prev_shapes + np.uint64(1)) + shapes + self._stutters,
        ]
        return [
            (mix64(hashes) % np.uint64(num_buckets)).astype(np.int64)
            for hashes in features
        ]

    @cached_property
    def _repeated(self) -> np.ndarray:
        return self.words.in_repeated_window(3)

    @cached_property
    def _stutters(self) -> np.ndarray:
        return ~is_run_start(self.words.text_of, self.words.codes)

    def _shapes(self) -> np.ndarray:
        shape_mask = is_run_start(self._word_of, self._kinds) | self._is_symbol
        word_idx = self._word_of[shape_mask]
        char_classes = self._kinds[shape_mask]
        positions = (
            np.arange(len(char_classes))
            - lengths_to_offsets(self._per_word(shape_mask))[word_idx]
        )
        shapes = np.zeros(len(self._lengths), np.uint64)
        np.add.at(shapes, word_idx, mix64(mix64(char_classes + (positions << 21))))
        return shapes

    def _per_word(self, char_mask: np.ndarray) -> np.ndarray:
        return np.bincount(self._word_of[char_mask], minlength=len(self._lengths))

    def _character_share(self, char_mask: np.ndarray) -> np.ndarray:
        char_counts = self.words.total(self._per_word(char_mask)[self.words.codes])
        return char_counts / np.maximum(
            self.words.total(self._lengths[self.words.codes]), 1
        )

    def _word_share(self, word_mask: np.ndarray) -> np.ndarray:
        return self.words.total(word_mask) / np.maximum(self.words.counts, 1)


@dataclass(frozen=True)
class LabelingFunction:
    """Votes good or bad when `signal` reaches the `good` or `bad` threshold, otherwise abstains."""

    name: str
    signal: Callable[[TextBatch], np.ndarray]
    good: float
    bad: float

    def votes(self, batch: TextBatch) -> np.ndarray:
        scaled_signal = (self.signal(batch) - self.good) / (self.bad - self.good)
        too_short = batch.words.counts < _MIN_WORDS_TO_LABEL
        return np.select(
            [too_short, scaled_signal <= 0, scaled_signal >= 1],
            [ABSTAIN, GOOD, BAD],
            ABSTAIN,
        )


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", TextBatch.symbol_share, good=0.08, bad=0.13),
    LabelingFunction("capitals", TextBatch.capital_share, good=0.15, bad=0.4),
    LabelingFunction("plain_words", TextBatch.plain_word_share, good=0.85, bad=0.65),
    LabelingFunction(
        "function_words", TextBatch.function_word_share, good=0.12, bad=0.04
    ),
    LabelingFunction("sentences", TextBatch.sentence_share, good=0.035, bad=0.015),
    LabelingFunction("repeats", TextBatch.repeated_share, good=0.3, bad=0.8),
    LabelingFunction("stutter", TextBatch.stutter_share, good=0.05, bad=0.25),
    LabelingFunction("top_word", TextBatch.top_word_share, good=0.12, bad=0.2),
)


def _classify_code_point(code: int) -> int:
    category = unicodedata.category(chr(code))
    return ord(
        _SHAPE_BY_CATEGORY.get(category)
        or _SHAPE_BY_CATEGORY.get(category[0])
        or chr(code)
    )
