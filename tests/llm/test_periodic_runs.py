"""Tests for periodic run detection against brute force. All repetitive texts are synthetic."""

import hashlib
import time
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shareledger.llm import jobs, ntt
from shareledger.llm.periodic_runs import (
    _runs_to_list_array,
    _find_batch_runs,
    find_runs,
)
from shareledger.llm.words import Words
from tests.llm.samples import make_documents_df, physical_plan, prose, split_words
from tests.support import collect_sorted


def brute_force(words, min_length=12):
    """Return all runs as (start, length, period), sorted by start and period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=0, append=0)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        long_enough = lengths >= max(min_length, 2 * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            periods_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods_by_span.items()),
        key=lambda r: r[::2],
    )


def collapse_runs(words, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(words) if n not in dropped)


def expected_summary(doc_id, words):
    runs = brute_force(words)
    longest = min(runs, key=lambda run: (-run[1], run), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    digests = [
        hashlib.sha256(t.encode()).hexdigest()
        for t in (runs_csv, collapse_runs(words, runs))
    ]
    return (doc_id, len(runs), *longest_stats, *digests)


def run_search(texts, min_length=12):
    words = Words.of(pa.array([" ".join(text) for text in texts], pa.string()))
    runs_per_text = _runs_to_list_array(
        words, _find_batch_runs(words, min_length)
    ).to_pylist()
    return [[tuple(run.values()) for run in runs] for runs in runs_per_text]


REPETITIVE_TEXTS = st.recursive(
    st.text("abc", min_size=1, max_size=5),
    lambda children: st.builds(
        lambda parts, repeats: ("".join(parts) * repeats)[:400],
        st.lists(children, min_size=1, max_size=3),
        st.integers(1, 30),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(REPETITIVE_TEXTS, max_size=3).map("".join), max_size=4),
    st.integers(2, 30),
)
def test_nested_repeats_match_brute_force_for_any_min_length(texts, min_length):
    assert run_search(texts, min_length) == [
        brute_force(list(text), min_length) for text in texts
    ]


def test_fibonacci_word_runs_match_brute_force():
    previous, word = "a", "ab"
    while len(word) < 4000:
        previous, word = word, word + previous
    assert run_search([word]) == [brute_force(list(word))]


def test_min_length_boundary_for_each_period():
    def make_periodic_words(period, length, offset):
        return [f"x{n}" for n in range(offset)] + [
            str(n % period) for n in range(length)
        ]

    cases = [
        (period, max(12, 2 * period), offset)
        for period in range(1, 140)
        for offset in (0, 1, 7)
    ]
    assert run_search([make_periodic_words(*case) for case in cases]) == [
        [case[::-1]] for case in cases
    ]
    assert not any(
        run_search(
            [
                make_periodic_words(period, length - 1, offset)
                for period, length, offset in cases
            ]
        )
    )


def test_long_runs_take_near_linear_time():
    start_time = time.process_time()
    assert run_search(["a" * 400_000, ("a" * 150_000 + "b") * 2]) == [
        [(0, 400_000, 1)],
        [(0, 150_000, 1), (0, 300_002, 150_001), (150_001, 150_000, 1)],
    ]
    assert time.process_time() - start_time < 60


def test_collision_modulo_one_prime_is_not_a_match():
    prime = next(iter(ntt._PRIMES))
    first_diff = next(n for n in range(50_000) if ((prime - n * n) ** 0.5).is_integer())
    window = np.array([[first_diff], [int((prime - first_diff**2) ** 0.5)], [0], [0]])
    block = np.zeros((2, 1), np.int64)
    assert ntt._sum_squared_differences(block, window, prime)[0] == 0
    assert ntt.find_occurrences(block, window).ravel().tolist() == [False, False, True]


@pytest.mark.parametrize("prime", ntt._PRIMES)
def test_squared_differences_are_exact_for_large_values(prime):
    values = np.random.default_rng(0).integers(2**31, size=(80, 1))
    block = values[:16].astype(object)
    window = values[16:].astype(object)
    expected = [((window[n : n + 16] - block) ** 2).sum() % prime for n in range(49)]
    assert (
        ntt._sum_squared_differences(values[:16], values[16:], prime).ravel().tolist()
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(Random(1), 30_000)
    expected = {
        None: ([], ""),
        " \n": ([], ""),
        "É\t é\xa0é " * 6: ([(0, 12, 2)], "É é\xa0é"),
        "go " * 11: ([], " ".join(["go"] * 11)),
        f"{long_text} {long_text} end": ([(0, 60_000, 30_000)], f"{long_text} end"),
    }
    input_df = make_documents_df(spark, [(None, text) for text in expected] * 2)
    result_df = find_runs(
        input_df.withColumns({"repetition": F.lit(0), "runs": F.lit(1)})
    )
    assert result_df.columns == [*input_df.columns, "repetition", "runs"]
    actual = collect_sorted(
        result_df, "text", "repetition.runs", "repetition.collapsed"
    )
    assert len(actual) == 2 * len(expected)
    assert {
        text: ([tuple(r) for r in runs], collapsed) for text, runs, collapsed in actual
    } == expected
    assert find_runs(input_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        find_runs(input_df, min_length=1)


def test_summarizes_sample_corpus_and_tied_runs(spark, data_dir):
    sample_df = jobs.read_table(spark, str(data_dir / "sf0.01"), "documents")
    tied_df = make_documents_df(
        spark, [(-1, "x " + "a b " * 7 + "c " * 14), (-2, None)]
    )
    corpus_df = sample_df.unionByName(tied_df, allowMissingColumns=True)
    result_df = jobs.summarize_runs(corpus_df)
    assert "Exchange" not in physical_plan(result_df)
    expected = [
        expected_summary(n, split_words(text))
        for n, text in collect_sorted(corpus_df, "doc_id", "text")
    ]
    assert collect_sorted(result_df) == expected and expected[1][1:6] == (
        2,
        1,
        14,
        2,
        7000,
    )
