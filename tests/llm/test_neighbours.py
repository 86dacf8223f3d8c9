"""Tests for multi-index nearest neighbour search against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from shareledger.llm import jobs, neighbours
from shareledger.llm.multi_index import Codebooks
from shareledger.llm.neighbours import NeighbourIndex
from tests.support import make_df, collect_sorted

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, k):
    """Validate the ranks and scores of (query, rank, id, score) rows and return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    queries = sorted({row[0] for row in results})
    hits = 0
    for query in queries:
        query_rows = [row for row in results if row[0] == query]
        assert [row[1] for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(query_rows, key=lambda row: (-row[3], row[2]))
        exact_scores = [np.dot(vectors[query], vectors[row[2]]) for row in query_rows]
        assert [row[3] for row in query_rows] == pytest.approx(exact_scores, rel=1e-12)
        scores = np.where(ids == query, -np.inf, (matrix * vectors[query]).sum(axis=1))
        hits += len(
            {row[2] for row in query_rows} & set(ids[np.lexsort((ids, -scores))[:k]])
        )
    return hits / (k * len(queries))


def test_traverses_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(500, 7)), 9)
    query = rng.normal(size=7)
    distances = -np.add.outer(codebooks.first @ query[:4], codebooks.second @ query[4:])
    assert list(codebooks.traverse(query)) == np.argsort(distances, axis=None).tolist()


def test_clustered_vectors_with_varying_norms_and_many_duplicates(spark, monkeypatch):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    matrix = (matrix + rng.normal(0, 0.2, matrix.shape)) * rng.uniform(
        0.5, 2, (3000, 1)
    )
    matrix[::3] = matrix[0] / 10
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    index = NeighbourIndex(vectors_df, block_entries=200)
    search_budgets = []
    original_search = NeighbourIndex._search
    monkeypatch.setattr(
        NeighbourIndex,
        "_search",
        lambda *args: search_budgets.append(args[-1]) or original_search(*args),
    )
    results = collect_sorted(
        index.search(vectors_df.filter("vec_id % 10 = 0"), 10, trial_queries=60)
    )
    assert (
        len(results) == 3000
        and compute_recall(results, dict(enumerate(matrix)), 10) >= 0.9
    )
    assert search_budgets[-1] < 600
    assert index._blocks.agg(F.max(F.size("ids"))).first()[0] < 300


def test_sends_block_to_python_once_per_task_regardless_of_probe_count(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(20, 16))[np.arange(2000) % 20] + rng.normal(
        0, 0.1, (2000, 16)
    )
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    cogroup_calls = []
    original_cogroup = GroupedData.cogroup
    monkeypatch.setattr(
        GroupedData,
        "cogroup",
        lambda *args: cogroup_calls.append(args) or original_cogroup(*args),
    )
    index = NeighbourIndex(vectors_df, block_entries=200)
    results = []
    for bytes_per_task in (1 << 30, 20_000):
        monkeypatch.setattr(neighbours, "_VISIT_BYTES_PER_TASK", bytes_per_task)
        results.append(
            collect_sorted(index._search(vectors_df.toDF("id", "vector"), 5, 100))
        )
    (probe_count, unsplit_block_count), (_, split_block_count) = (
        [side._df.count() for side in pair] for pair in cogroup_calls
    )
    assert (
        unsplit_block_count <= index._blocks.count() < split_block_count < probe_count
        and results[0] == results[1]
    )


def test_oversized_vectors_are_scored_in_full_without_padding_others(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(400, 8)).tolist()))
    rows += [
        (n, [5.0] * 8 + [0.5] * length)
        for n, length in ((400, 999_992), (401, 600_000))
    ]
    index = NeighbourIndex(vectors_df := make_df(spark, VECTOR_SCHEMA, rows))
    assert index._layout.value.dimension == 8
    assert collect_sorted(index.search(vectors_df.filter("vec_id >= 400"), 1)) == [
        (400, 1, 401, 150_200.0),
        (401, 1, 400, 150_200.0),
    ]


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (3, [2.0]),
        (2, [-1.0, 0.0, 5.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    conflicting_columns = ("id", "vector", "cell", "score")
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in conflicting_columns}
    )
    assert collect_sorted(
        NeighbourIndex(vectors_df).search(vectors_df.filter("vec_id not in (2, 3)"), 20)
    ) == [
        *[(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)],
        *[(4, 1, 3, 4.0), (4, 2, 1, 2.0), (4, 3, 2, -2.0)],
    ]


def test_handles_empty_and_single_row_input(spark):
    for rows in ([], [(0, [1.0])]):
        vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
        result_df = NeighbourIndex(vectors_df).search(vectors_df, 5)
        assert result_df.isEmpty() and result_df.columns == [
            "query_id",
            "rank",
            "id",
            "score",
        ]


def test_job_meets_recall_target_on_sample_vectors(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    vectors = dict(
        collect_sorted(
            jobs.read_table(spark, input_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    results = collect_sorted(jobs.nearest_neighbours(spark, input_dir))
    assert {row[0] for row in results} == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    assert compute_recall(results, vectors, 20) >= 0.9
