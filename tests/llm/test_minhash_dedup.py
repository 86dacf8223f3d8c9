"""Tests for MinHash deduplication against a brute-force all-pairs comparison."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shareledger.llm import jobs
from shareledger.llm.arrays import Lists, lengths_to_offsets
from shareledger.llm.minhash import BATCH_HASHES, Scheme, posterior_above
from shareledger.llm.minhash_dedup import MinHashDedup
from tests.llm import test_jaccard_join
from tests.llm.samples import make_documents_df, apply_random_edits, prose
from tests.support import collect_sorted


def brute_force(rows, width=3, percent=85):
    exact = test_jaccard_join.brute_force(rows, width, percent)
    return [
        (doc_id, size, min_id, doc_id == min_id) for doc_id, size, min_id, _ in exact
    ]


def run_dedup(spark, rows, width=3, percent=85, **options):
    return MinHashDedup(
        make_documents_df(spark, rows), width=width, percent=percent, **options
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    base = prose(rng, 150)
    passage = prose(rng, 120)
    long_text = prose(rng, 30_000)
    texts = [None, None, "", " \n", "one", "ONE", "one two", "É", "é"]
    texts += [long_text, apply_random_edits(rng, long_text, 99)]
    texts += [base] * 40 + [base.upper(), base.replace(" ", "\n\t")]
    texts += [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(120)]
    texts += [
        f"{passage} {prose(rng, length)}"
        for length in (3, 3, 9, 10, 10, 11, 14, 17, 18, 60)
    ]
    chain = [prose(rng, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    texts += chain + [prose(rng, rng.randint(1, 200)) for _ in range(60)]
    return list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def test_components_and_deduplicated_rows_match_brute_force(spark, rows):
    dedup = run_dedup(spark, rows)
    expected = brute_force(rows)
    assert collect_sorted(dedup.components()) == expected
    assert collect_sorted(dedup.one_of_each(), "doc_id") == [
        row[:1] for row in expected if row[3]
    ]


def test_results_unchanged_with_small_tiles_and_no_broadcasts(
    spark, rows, no_broadcasts
):
    assert collect_sorted(
        run_dedup(spark, rows, tile_shingles=1500).components()
    ) == brute_force(rows)


@pytest.mark.parametrize("percent", [60, 100])
def test_small_vocabulary_with_many_threshold_ties(spark, percent):
    rng = Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 9))) for _ in range(150)
    ]
    components_df = run_dedup(
        spark, enumerate(texts), 1, percent, tile_shingles=2000
    ).components()
    assert collect_sorted(components_df) == brute_force(enumerate(texts), 1, percent)


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    six_shingles = "a b c d e f g h"
    seven_shingles = "a b c d e f g h i"
    unrelated = "p q r s"
    input_rows = [
        (5, six_shingles),
        (5, six_shingles),
        (None, seven_shingles),
        (None, unrelated),
        (5, "z"),
        (7, None),
        (7, None),
    ]
    conflicting_columns = [
        "key",
        "holder",
        "size",
        "set",
        "label",
        "task",
        "signature",
        "kept",
    ]
    input_df = make_documents_df(spark, input_rows).withColumns(
        {name: F.lit(0) for name in conflicting_columns}
    )
    dedup = MinHashDedup(input_df, width=3, percent=85)
    assert collect_sorted(dedup.components()) == [
        *[
            (5, 1, 5, True),
            (5, 6, 5, True),
            (5, 6, 5, True),
            (7, 0, 7, True),
            (7, 0, 7, True),
        ],
        *[(None, 2, None, True), (None, 7, 5, False)],
    ]
    deduped_df = dedup.one_of_each()
    assert deduped_df.columns == input_df.columns and deduped_df.count() == 5
    assert MinHashDedup(input_df.limit(0)).components().isEmpty()


def test_avoids_all_pairs_comparison_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = Random(4)
    assignment_counts = []
    original_plausible = MinHashDedup._plausible
    base = prose(rng, 150)
    texts = [apply_random_edits(rng, base, 2) for _ in range(4000)]
    texts += [apply_random_edits(rng, base, 12) for _ in range(20)]
    monkeypatch.setattr(
        MinHashDedup,
        "_plausible",
        lambda *args: assignment_counts.append(args[1].count())
        or original_plausible(*args),
    )
    components_df = run_dedup(
        spark, enumerate(texts), tile_shingles=20_000
    ).components()
    assert collect_sorted(components_df, "id", "component_id") == [
        (n, n * (n >= 4000)) for n in range(4020)
    ]
    # Comparing against every tile would replicate each text to about 80 tasks per block.
    assert len(assignment_counts) == 2 and sum(assignment_counts) < 25 * len(texts)


def make_pair_sketches(scheme, n_shared, n_unique, n_pairs):
    """Return min-hashes for set pairs with `n_shared` common and `n_unique` other shingles each."""
    values = np.random.default_rng(5).integers(
        2**63, size=(n_pairs, 2, n_shared + n_unique)
    )
    values[:, 1, :n_shared] = values[:, 0, :n_shared]
    return scheme.min_hashes(
        Lists(
            values.ravel(),
            lengths_to_offsets(np.full(2 * n_pairs, n_shared + n_unique)),
        )
    )


def detection_rates(scheme, n_shared, n_unique, n_pairs=4000):
    """Return the fractions of generated pairs that become LSH candidates and that pass pruning."""
    min_hashes = make_pair_sketches(scheme, n_shared, n_unique, n_pairs)
    left = np.arange(0, 2 * n_pairs, 2)
    buckets = scheme.buckets(min_hashes).values.reshape(2 * n_pairs, -1)
    unpruned, _ = scheme.prune(scheme.signatures(min_hashes), left, left + 1)
    return (buckets[left] == buckets[left + 1]).any(axis=1).mean(), len(
        unpruned
    ) / n_pairs


@pytest.mark.parametrize("miss_probability", [0.2, 0.01, 1e-5])
def test_false_negative_rate_at_threshold_is_within_miss_probability(miss_probability):
    candidate_rate, pass_rate = detection_rates(
        Scheme.for_threshold(85, miss_probability), 170, 15
    )
    assert (1 - candidate_rate) + (1 - pass_rate) <= miss_probability


def test_pruning_removes_lsh_false_positives():
    candidate_rate, pass_rate = detection_rates(Scheme.for_threshold(85, 1e-5), 120, 40)
    assert candidate_rate > 0.4 and pass_rate < 0.001


def test_min_hashes_collide_independently_at_jaccard_similarity_rate():
    scheme = Scheme.for_threshold(85, 1e-5)
    min_hashes = make_pair_sketches(scheme, 170, 15, 4000)
    matches = (min_hashes[:, ::2] == min_hashes[:, 1::2]).sum(axis=0)
    assert matches.mean() == pytest.approx(scheme.hashes * 0.85, rel=0.002)
    assert matches.var() == pytest.approx(scheme.hashes * 0.85 * 0.15, rel=0.1)


def test_posterior_matches_beta_density_integral():
    rates = (np.arange(200_000) + 0.5) / 200_000
    for matches in (15, 24, 32):
        density = rates**matches * (1 - rates) ** (BATCH_HASHES - matches)
        integral = density[rates >= 0.85].sum() / density.sum()
        assert math.isclose(
            posterior_above(0.85, BATCH_HASHES)[matches], integral, rel_tol=1e-6
        )


def test_job_matches_brute_force_on_sample_corpus(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    input_rows = collect_sorted(
        jobs.read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(jobs.close_copies(spark, input_dir)) == brute_force(
        input_rows
    )
