"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shareledger.llm import jobs, packed_shuffle, shared_shingles
from shareledger.llm.arrays import mix64
from shareledger.llm.block_search import BlockSearch
from shareledger.llm.count_tree import CountTree, build_count_vectors
from shareledger.llm.jaccard_join import JaccardJoin
from shareledger.llm.shingles import shingle_sets
from tests.llm.samples import (
    make_documents_df,
    apply_random_edits,
    physical_plan,
    prose,
)
from tests.support import collect_sorted


def make_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(sets, percent):
    return [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if not x.isdisjoint(y) and 100 * len(x & y) >= percent * len(x | y)
    ]


def brute_force(rows, width=5, percent=75):
    sets = {doc_id: make_shingles(text, width) for doc_id, text in rows}
    members = {doc_id: {doc_id} for doc_id in sets}
    degree = dict.fromkeys(sets, 0)
    for a, b, _, _ in find_similar_pairs(sets, percent):
        degree[a], degree[b] = degree[a] + 1, degree[b] + 1
        if members[a] is not members[b]:
            members.update(dict.fromkeys(merged := members[a] | members[b], merged))
    return [(n, len(sets[n]), min(members[n]), degree[n]) for n in sorted(sets)]


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    base = prose(rng, 150)
    passage = prose(rng, 90)
    long_text = prose(rng, 30_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 99),
    ]
    texts += [base] * 40 + [base.upper(), base.replace(" ", "\n\t")]
    texts += [apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(120)]
    texts += [
        f"{passage} {prose(rng, length)}"
        for length in (3, 3, 3, 10, 14, 15, 15, 20, 20, 28, 60)
    ]
    texts += [f"{passage[::-1]} {prose(rng, 20)}" for _ in range(4)]
    chain = [prose(rng, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    texts += chain + [prose(rng, rng.randint(1, 200)) for _ in range(60)]
    return list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


@pytest.fixture(scope="module")
def join(spark, rows):
    return JaccardJoin(make_documents_df(spark, rows).repartition(3))


def test_components_and_link_counts(join, rows):
    assert collect_sorted(join.components(count_links=True)) == brute_force(rows)


def test_pairs_between_representatives(join, rows):
    min_ids = {
        make_shingles(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    representatives = {doc_id: shingles for shingles, doc_id in min_ids.items()}
    assert collect_sorted(join.pairs()) == find_similar_pairs(representatives, 75)
    assert collect_sorted(join.membership()) == sorted(
        (doc_id, min_ids[shingles] if (shingles := make_shingles(text)) else doc_id)
        for doc_id, text in rows
    )


def test_keeps_one_document_per_component(join, rows):
    expected_ids = sorted({(component,) for _, _, component, _ in brute_force(rows)})
    assert collect_sorted(join.one_of_each(), "doc_id") == expected_ids


def test_results_unchanged_with_small_tiles_and_no_broadcasts(
    spark, rows, no_broadcasts
):
    tiled_join = JaccardJoin(make_documents_df(spark, rows), tile_shingles=15_000)
    assert collect_sorted(tiled_join.components(count_links=True)) == brute_force(rows)


def test_small_vocabulary_with_many_threshold_ties(spark):
    rng = Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 9))) for _ in range(150)
    ]
    join = JaccardJoin(
        make_documents_df(spark, enumerate(texts)),
        width=1,
        percent=60,
        tile_shingles=2000,
    )
    assert collect_sorted(join.components(count_links=True)) == brute_force(
        enumerate(texts), 1, 60
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    three_shingles = "a b c d e f g"
    four_shingles = "a b c d e f g h"
    unrelated = "p q r s t u"
    input_rows = [
        (5, three_shingles),
        (5, three_shingles),
        (None, four_shingles),
        (None, unrelated),
        (5, "z"),
        (7, None),
        (7, None),
    ]
    conflicting_columns = ["key", "holder", "size", "set", "_leads", "value", "id"]
    input_df = make_documents_df(spark, input_rows).withColumns(
        {name: F.lit(0) for name in conflicting_columns}
    )
    join = JaccardJoin(input_df)
    assert collect_sorted(join.components(count_links=True)) == [
        *[(5, 1, 5, 0), (5, 3, 5, 2), (5, 3, 5, 2), (7, 0, 7, 0), (7, 0, 7, 0)],
        *[(None, 2, None, 0), (None, 4, 5, 2)],
    ]
    deduped_df = join.one_of_each()
    assert deduped_df.columns == input_df.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (5, three_shingles),
        (5, "z"),
        (7, None),
        (7, None),
        (None, unrelated),
    ]


def test_avoids_all_pairs_comparison_for_near_duplicates_and_near_misses(
    spark, monkeypatch
):
    rng = Random(4)
    assignment_counts = []
    original_run = BlockSearch._run
    base, passage = prose(rng, 150), prose(rng, 84)
    texts = [apply_random_edits(rng, base, 2) for _ in range(3000)]
    texts += [f"{passage} {prose(rng, 22)}" for _ in range(3000)]
    monkeypatch.setattr(
        BlockSearch,
        "_run",
        lambda *args: assignment_counts.append(args[1].count()) or original_run(*args),
    )
    components_df = JaccardJoin(
        make_documents_df(spark, enumerate(texts)), tile_shingles=40_000
    ).components()
    assert collect_sorted(components_df, "id", "component_id") == [
        (n, n * (n >= 3000)) for n in range(6000)
    ]
    # Comparing against every tile in its group would replicate each text to about 50 tasks.
    assert len(assignment_counts) == 2 and sum(assignment_counts) < 6 * len(texts)


def test_scans_texts_once_and_results_unchanged_with_many_small_buckets(
    spark, rows, no_broadcasts, monkeypatch
):
    plans = []
    original_materialize = shared_shingles.materialize
    monkeypatch.setattr(shared_shingles, "_BUCKET_SHINGLES", 1)
    monkeypatch.setattr(packed_shuffle, "_FANOUT", 4)
    monkeypatch.setattr(
        shared_shingles,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or original_materialize(df),
    )
    join = JaccardJoin(
        original_materialize(make_documents_df(spark, rows).repartition(8))
    )
    assert collect_sorted(join.components()) == [row[:3] for row in brute_force(rows)]
    pre_shuffle_plan = plans[0].partition("Exchange")[2]
    assert "MapInArrow" in pre_shuffle_plan and "Exchange" not in pre_shuffle_plan
    assert "Join" not in plans[0] and "text#" not in physical_plan(join._sharing)


def test_rows_stay_packed_when_buckets_far_exceed_entries_per_task():
    def get_partition_key(entries):
        return entries[0].view(np.uint64)

    shuffle = packed_shuffle.PackedShuffle.sized_for(
        get_partition_key, 10**12, 10**5, 8
    )
    assert shuffle.buckets[-1] >= 10**7
    for level, parent_buckets in enumerate([1, *shuffle.buckets[:-1]]):
        hashes = (mix64(np.arange(10**5)) >> np.uint64(24)).view(np.int64)
        entries = np.stack(
            [hashes * parent_buckets, np.arange(10**5) * (-1) ** np.arange(10**5)]
        )
        packed = shuffle.pack(entries, level)
        assert len(packed) <= 256
        unpacked = np.hstack(
            list(packed_shuffle._map_buckets(lambda e: e, np.inf, [packed]))
        )
        assert (unpacked[:, np.argsort(abs(unpacked[1]))] == entries).all()


def test_handles_empty_input(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert join.components().isEmpty() and join.one_of_each().isEmpty()


def test_count_tree_keeps_all_similar_pairs_and_prunes_most_others():
    rng = Random(3)
    texts = [prose(rng, rng.randint(100, 120)) for _ in range(400)]
    texts += [apply_random_edits(rng, text, 2) for text in texts[:50]]
    sets = shingle_sets(pa.array(texts), 5)
    indices = np.arange(len(texts))
    tree = CountTree.over(indices, build_count_vectors(sets), sets.lengths)
    candidates = {pair for batch in tree.search(indices, 75) for pair in zip(*batch)}
    assert {(n, 400 + n) for n in range(50)} <= candidates and len(candidates) < 60


def test_job_matches_brute_force_on_sample_corpus(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    input_rows = collect_sorted(
        jobs.read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(jobs.near_duplicates(spark, input_dir)) == [
        row[:3] for row in brute_force(input_rows)
    ]
