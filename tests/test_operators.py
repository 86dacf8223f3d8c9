"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from datetime import datetime, timedelta
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shareledger.operators import graphs
from shareledger.operators.intervals import join_version_as_of
from shareledger.operators.keys import assign_keys
from shareledger.operators.ordered import (
    Segments,
    running_max,
    latest,
    previous_non_null,
    total,
)
from shareledger.operators.pagerank import page_rank
from shareledger.operators.ranges import _assign_bins, moving_totals, overlap_join
from shareledger.operators.ranking import (
    filter_to_max,
    keep_top_ranks,
    with_overall_rank,
)
from shareledger.operators.similarity import find_similar_sets
from tests.support import assert_same_rows, make_df, collect_rows, collect_sorted

EDGE_SCHEMA = "source long, target long"


@pytest.mark.usefixtures("tiny_segments")
def test_running_aggregates_carry_across_segments(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, None, n]), n, rng.choice([None] * 9 + [-3, 5, 8]))
        for n in range(600)
    ]
    df = make_df(spark, "key int, step int, value long", rng.sample(rows, len(rows)))
    value_col = F.col("value")
    segments = Segments(df, ["key"], ["step"])
    result_df = segments.running(
        df,
        sum=total(value_col),
        top=running_max(value_col),
        last=latest(value_col),
        before=previous_non_null(value_col),
    )

    expected, values_by_key = [], {}
    for key, step, value in rows:
        preceding = values_by_key.get(key, [])
        window = values_by_key[key] = preceding + ([] if value is None else [value])
        aggregates = (
            (sum(window), max(window), window[-1]) if window else (None, None, None)
        )
        expected.append(
            (key, step, value, *aggregates, preceding[-1] if preceding else None)
        )
    assert segments.any_cut
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize("partitions", [1, 7])
def test_assigned_keys_are_consecutive_regardless_of_partitioning(spark, partitions):
    df = spark.range(-200, 300).repartition(partitions)
    keyed_df = assign_keys(df, ["id"], 2**40, "key", where=F.col("id") % 5 != 0)
    counts = accumulate(n % 5 != 0 for n in range(-200, 300))
    expected = [
        (n, 2**40 + count if n % 5 else None)
        for n, count in zip(range(-200, 300), counts)
    ]
    assert collect_sorted(keyed_df) == expected


@pytest.mark.usefixtures("tiny_segments")
def test_ranking_keeps_ties_and_ignores_nulls(spark):
    rng = random.Random(2)
    rows = [
        (n, rng.randrange(3), rng.choice([None, *range(-9, 30)])) for n in range(150)
    ]
    df = make_df(spark, "id int, team int, value int", rows)
    non_null_rows = [r for r in rows if r[2] is not None]
    team_rank = {
        r: 1 + sum(o[1] == r[1] and o[2] > r[2] for o in non_null_rows)
        for r in non_null_rows
    }
    overall_rank = {
        r: 1 + sum(o[2] > r[2] for o in non_null_rows) for r in non_null_rows
    }

    assert collect_sorted(filter_to_max(df, "value")) == [
        r for r in non_null_rows if overall_rank[r] == 1
    ]
    assert collect_sorted(filter_to_max(df, "value", ["team"])) == [
        r for r in non_null_rows if team_rank[r] == 1
    ]
    top_df = keep_top_ranks(df, "value", ["team"], 4, "rank")
    assert collect_sorted(top_df, "id", "rank") == [
        (r[0], team_rank[r]) for r in non_null_rows if team_rank[r] <= 4
    ]
    assert collect_sorted(with_overall_rank(df, "value", "rank")) == [
        (*r, overall_rank.get(r)) for r in rows
    ]


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize("period", [7, 1000], ids=["many pages", "one page"])
def test_as_of_join_handles_nested_open_ended_and_reversed_intervals(spark, period):
    rng = random.Random(3)
    history = [
        (
            rng.randrange(2),
            start,
            start + rng.choice([-1, 0, 1, 2, 3, 9, 70]),
            rng.choice([None, 1, 2]),
        )
        for start in rng.choices(range(200), k=150)
    ] + [(1, 90, None, 5), (2, 10, None, None)]
    probes = [(n, n % 4, n // 4 - 5) for n in range(1200)]
    result_df = join_version_as_of(
        make_df(spark, "id int, key int, at int", probes),
        make_df(spark, "key int, time_start int, time_end int, value int", history),
        ["key"],
        at="at",
        value="value",
        period_of=lambda time_col: F.floor(time_col / period),
    )

    def find_effective_version(key, as_of):
        valid_versions = [
            (s, v)
            for k, s, e, v in history
            if k == key and s <= as_of and (e is None or as_of < e)
        ]
        return max(
            valid_versions,
            key=lambda version: (version[0], version[1] or 0),
            default=(None, None),
        )

    assert collect_sorted(result_df) == [
        (n, key, as_of, *find_effective_version(key, as_of)) for n, key, as_of in probes
    ]


@pytest.mark.parametrize("percent", [30, 50])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(spark, percent):
    rng = random.Random(percent)
    sets = {n: {0, *rng.sample(range(16), rng.randrange(1, 12))} for n in range(60)}
    sets[60] = sets[59]
    members_df = make_df(
        spark, "set_id int, member int", [(n, m) for n in sets for m in sets[n]]
    )
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations([n for n in sets if len(sets[n]) >= 3], 2)
    ]
    expected = [
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if 100 * n_shared >= percent * n_union
    ]
    assert_same_rows(
        collect_rows(find_similar_sets(members_df, percent, min_size=3)), expected
    )


def make_cyclic_graph() -> list[tuple[int, int]]:
    """Build a long cycle with a long path to a short cycle, a hub, a self-loop and random edges."""
    rng = random.Random(4)
    cycle = [(n + 1, n) for n in range(60)] + [(0, 60)]
    tail = [(n, n + 1) for n in range(60, 100)] + [(100, 99)]
    hub = [(200, n) for n in range(201, 240)]
    random_edges = [
        (rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(75)
    ]
    return cycle + tail + hub + random_edges + [(500, 500)]


def reachable_nodes(edges: list[tuple[int, int]]) -> dict[int, set[int]]:
    reachable = {node: {node} for edge in edges for node in edge}
    while any(not reachable[target] <= reachable[source] for source, target in edges):
        for source, target in edges:
            reachable[source] |= reachable[target]
    return reachable


def test_connected_components(spark):
    edges = make_cyclic_graph()
    reachable = reachable_nodes(edges + [edge[::-1] for edge in edges])
    expected = [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]
    assert_same_rows(
        collect_rows(graphs.connected_components(make_df(spark, EDGE_SCHEMA, edges))),
        expected,
    )


def test_strongly_connected_components(spark):
    reachable = reachable_nodes(make_cyclic_graph())
    components = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert_same_rows(
        collect_rows(
            graphs.strong_components(make_df(spark, EDGE_SCHEMA, make_cyclic_graph()))
        ),
        expected,
    )


def test_roots_and_ancestors_handle_long_chains_and_cycles(spark):
    chain = [(n + 1, n) for n in range(70)]
    cycle = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 103)]
    parents_df = make_df(spark, "node long, parent long", chain + cycle)
    expected_roots = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycle
    ]
    assert collect_sorted(graphs.find_roots(parents_df)) == expected_roots
    expected_ancestors = [
        (node, ancestor)
        for node, reachable in reachable_nodes(chain + cycle).items()
        for ancestor in reachable - {node}
    ]
    assert collect_sorted(graphs.find_ancestors(parents_df)) == sorted(
        expected_ancestors
    )


def test_page_rank_matches_exact_solution_within_tolerance(spark):
    rng = random.Random(5)
    # Nodes 25 to 29 have no outgoing edges, node 30 has no incoming edges, and many edges repeat.
    edges = [
        (rng.randrange(25), rng.choice([0, rng.randrange(30)])) for _ in range(400)
    ]
    edges.append((30, 1))
    adjacency = np.zeros((31, 31))
    for source, target in edges:
        adjacency[target, source] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact_scores = np.linalg.solve(
        np.eye(31) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(31, 0.15 / 31)
    )

    scores = [
        score
        for _, score in collect_sorted(page_rank(make_df(spark, EDGE_SCHEMA, edges)))
    ]
    assert scores == pytest.approx(exact_scores, rel=1e-3)
    assert sum(scores) == pytest.approx(1)


def test_overlap_join_returns_each_pair_once_for_any_range_length(spark):
    rng = random.Random(7)

    def make_random_range():
        start = datetime(1969, 6, 1) + timedelta(
            hours=rng.randrange(40) * rng.choice([1, 500])
        )
        length = rng.choice([-1, 0, 1, 9, 10, 150, 160, 2500, 40_000, 9_000_000, None])
        end = None if length is None else start + timedelta(hours=length)
        return rng.choice([1, 1, 2]), start, end

    left, right = ([(n, *make_random_range()) for n in range(120)] for _ in range(2))
    expected = []
    for (a, a_key, a_start, a_end), (b, b_key, b_start, b_end) in product(left, right):
        start, end = max(a_start, b_start), min(
            filter(None, [a_end, b_end]), default=None
        )
        if a_key == b_key and (end is None or start < end):
            expected.append((a, b, start, end))
    input_dfs = [
        make_df(
            spark,
            f"{prefix} int, key int, {prefix}0 timestamp_ntz, {prefix}1 timestamp_ntz",
            rows,
        )
        for prefix, rows in (("a", left), ("b", right))
    ]
    joined_df = overlap_join(*input_dfs, ["key"], ("a0", "a1"), ("b0", "b1"))
    assert (
        collect_sorted(joined_df, "a", "b", "overlap_start", "overlap_end") == expected
    )


def test_binning_limits_join_candidates_for_short_ranges(spark):
    start_expr = "timestamp_ntz'2000-01-01' + make_dt_interval(0, int(id))"
    ranges_df = spark.range(20_000).selectExpr(
        f"{start_expr} AS a", f"{start_expr} + INTERVAL 1 HOUR AS b"
    )
    left_df, right_df = (
        _assign_bins(ranges_df, ("a", "b"), "span", is_left)
        for is_left in (True, False)
    )
    assert (
        left_df.join(right_df, ["_bits", "_left_is_home", "_bin"]).count() < 15 * 20_000
    )


def test_moving_totals_span_segment_boundaries_of_hot_key(spark, tiny_segments):
    rng = random.Random(8)
    window = timedelta(hours=24)
    times = [
        datetime(2024, 3, 8) + timedelta(hours=rng.randrange(120)) for _ in range(300)
    ]
    rows = [(rng.choice([1, 1, 1, 2]), time, rng.randint(-3, 9)) for time in times]
    expected = {
        (
            key,
            time,
            sum(v for k, t, v in rows if k == key and time - window < t <= time),
        )
        for key, time, _ in rows
    }
    df = make_df(spark, "key int, time timestamp_ntz, value int", rows)
    totals_df = moving_totals(df, ["key"], "time", window, sum=F.col("value"))
    assert collect_sorted(totals_df) == sorted(expected)
