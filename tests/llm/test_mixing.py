"""Tests for source mixing against hand-computed targets and a sort-by-hash reference."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from shareledger.llm import jobs
from shareledger.llm.mixing import Corpus, _sampling_hash
from tests.llm.samples import make_documents_df, split_words
from tests.support import make_df, collect_sorted


def weights(spark, **source_weights):
    return make_df(spark, "source string, weight double", source_weights.items())


def assert_near_targets(allocation):
    by_source = defaultdict(list)
    for row in allocation:
        by_source[row.source].append(row)
    for rows in by_source.values():
        sampled_words = sum(row.copies * row.size for row in rows)
        assert abs(sampled_words - rows[0].target) <= max(row.size for row in rows) / 2
        assert max(row.copies for row in rows) <= min(
            3, min(row.copies for row in rows) + 1
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 70, "é": 400, "😀": 0, "\uffee": 300, None: 220}
    corpus = Corpus(
        make_documents_df(
            spark, [(1, "w " * size, source) for source, size in sizes.items()]
        )
    )
    weights_df = corpus.weights_in_turn([5.0, 2.0, 1.0])
    assert dict(collect_sorted(weights_df)) == {
        "B": 5,
        "a": 2,
        "é": 1,
        "\uffee": 5,
        "😀": 2,
        None: 1,
    }
    targets = dict(collect_sorted(corpus.plan(weights_df), "source", "target"))
    unit_share = (1000 - 30 - 210) / 7
    expected = {
        "B": 30,
        "a": 210,
        "é": unit_share,
        "\uffee": 5 * unit_share,
        "😀": 0,
        None: unit_share,
    }
    assert targets == pytest.approx(expected)


def test_skewed_source_is_within_one_document_of_target_and_samples_nest(
    spark, no_broadcasts
):
    rng = Random(1)
    rows = [
        (n, "w " * rng.randint(0, 9), "hot" if n % 4 else f"s{n % 3}")
        for n in range(30_000)
    ]
    corpus = Corpus(make_documents_df(spark, rows))
    plan = corpus.plan(weights(spark, hot=3.0, s0=1.0, s1=2.0), budgets=[0.2, 0.5, 1.0])
    by_budget = defaultdict(list)
    for row in corpus.allocation(plan).orderBy("id").collect():
        by_budget[row.budget].append(row)
    for allocation in by_budget.values():
        assert_near_targets(allocation)
        assert not any(row.copies for row in allocation if row.source == "s2")
    for small, medium, large in zip(
        *(by_budget[b] for b in (0.2, 0.5, 1.0)), strict=True
    ):
        assert small.copies <= medium.copies <= large.copies


def test_threshold_sampling_matches_sorting_by_hash(spark):
    rng = Random(2)
    rows = [(n, "w " * rng.randint(1, 40), "abbc"[n % 4]) for n in range(6000)]
    corpus = Corpus(make_documents_df(spark, rows))
    allocation_df = corpus.allocation(corpus.plan(weights(spark, a=5.0, b=2.0, c=1.3)))
    sorted_rows = allocation_df.orderBy(_sampling_hash(F.col("id"))).collect()
    for source in "abc":
        source_rows = [row for row in sorted_rows if row.source == source]
        full_epochs, remaining_words = divmod(
            source_rows[0].target, sum(row.size for row in source_rows)
        )
        for row in source_rows:
            assert row.copies == full_epochs + (2 * remaining_words >= row.size)
            remaining_words -= row.size


def test_mix_replicates_edge_case_rows_as_allocated_and_preserves_columns(spark):
    rows = [(n, "w " * 10, "small") for n in range(10)] + [
        (n, "w " * 30, None) for n in range(10, 40)
    ]
    rows += [
        (50, None, "empty"),
        (51, "", "small"),
        (None, "w w", "small"),
        (52, "w", "small"),
    ] * 2
    rows += [(60, "w\n" * 300_000, "long")]
    conflicting_columns = ["size", "id", "plan", "_plan", "copies", "key"]
    input_df = make_documents_df(spark, rows).withColumns(
        {name: F.lit(1) for name in conflicting_columns}
    )
    corpus = Corpus(input_df)
    plan = corpus.plan(corpus.weights_in_turn([1.0]), budgets=[0.0025])
    allocation = corpus.allocation(plan).collect()
    mixed_df = corpus.mix(plan)
    assert len(allocation) == len(rows) and mixed_df.columns == input_df.columns
    assert_near_targets(allocation)
    copies = Counter(row.id for row in allocation for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed_df.collect()) == copies and copies[0] >= 2
    )


def test_handles_empty_input_and_null_text(spark):
    for rows in ([], [(1, None, "s")]):
        corpus = Corpus(make_documents_df(spark, rows))
        plan = corpus.plan(corpus.weights_in_turn([1.0]))
        assert collect_sorted(corpus.allocation(plan), "target", "copies") == [
            (0.0, 0)
        ] * len(rows)


def test_job_is_deterministic_and_needs_no_python_workers(
    spark, data_dir, tmp_path, no_python
):
    input_dir = str(data_dir / "sf0.01")
    jobs.source_mix(spark, input_dir).write.parquet(
        output_path := str(tmp_path / "mix")
    )
    result_df = spark.read.parquet(output_path)
    assert collect_sorted(result_df) == collect_sorted(
        jobs.source_mix(spark, input_dir)
    )
    rows = result_df.join(
        jobs.read_table(spark, input_dir, "documents"), "doc_id"
    ).collect()
    assert all(row.size == len(split_words(row.text)) for row in rows)
    assert_near_targets(rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
