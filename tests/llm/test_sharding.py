"""Tests for sharding, compared with a sequential greedy assignment of groups."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shareledger.llm import jobs
from shareledger.llm.sharding import assign_shards, plan_shard_cycles, write_shards
from tests.llm.samples import make_documents_df
from tests.support import make_df, collect_sorted


def run_assign_shards(spark, rows, num_shards, **options):
    # The column names deliberately collide with the operator's internal columns.
    df = make_df(spark, "order long, group string, size long, row int, first int", rows)
    columns = {name: F.col(name) for name in ("group", "size", "order")}
    return assign_shards(df, num_shards, **columns, **options)


def validated_shard_loads(placements, num_shards):
    """Validate (group, size, shard, slot) placements and return the load of each shard."""
    loads = [0] * num_shards
    shard_slots = defaultdict(list)
    group_locations = defaultdict(list)
    for group, size, shard, slot in placements:
        loads[shard] += size or 0
        shard_slots[shard].append(slot)
        group_locations[group].append((shard, slot))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )
    for shard, start, count, locs in (
        (*min(locs), len(locs), locs) for locs in group_locations.values()
    ):
        assert sorted(locs) == [(shard, start + n) for n in range(count)]
    return loads


def collect_placements(df):
    return collect_sorted(df, "group", "size", "place.shard", "place.slot")


def assign_sequentially(rows, num_shards):
    """Greedily assign (order, group, size) rows; return each group's shard and the shard loads."""
    sizes = Counter()
    loads = [0] * num_shards
    shard_by_group = {}
    for _, group, size in rows:
        sizes[group] += size
    for group in sorted(sizes, key=lambda group: (-sizes[group], group)):
        shard_by_group[group] = loads.index(min(loads))
        loads[shard_by_group[group]] += sizes[group]
    return shard_by_group, loads


def assert_matches_sequential(spark, rows, num_shards):
    placements = collect_placements(run_assign_shards(spark, rows, num_shards))
    shard_by_group = {group: shard for group, _, shard, _ in placements}
    assert (
        shard_by_group,
        validated_shard_loads(placements, num_shards),
    ) == assign_sequentially(rows, num_shards)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 70), max_size=8),
    st.integers(1, 9),
)
def test_bulk_assignment_matches_sequential_assignment(counts, num_shards):
    cycles = list(plan_shard_cycles(sorted(counts.items(), reverse=True), num_shards))
    assignments = {
        (size, rank): cycle[(rank - first_rank) % len(cycle)]
        for size, first_rank, cycle in cycles
        for rank in range(first_rank, counts[size])
    }
    groups = [
        (0, (size, rank), size) for size in counts for rank in range(counts[size])
    ]
    assert assignments == assign_sequentially(groups, num_shards)[0]
    assert len(cycles) <= (num_shards + 1) * len(counts)


def test_plan_stays_small_for_a_trillion_groups():
    assert len(list(plan_shard_cycles([(10**9, 3), (17, 10**12 + 1)], 40))) <= 5


def test_matches_sequential_with_few_groups(spark):
    rng = Random(1)
    rows = [(n, f"g{rng.randrange(150):03}", rng.randint(20, 400)) for n in range(400)]
    assert_matches_sequential(spark, rows, 7)


def test_matches_sequential_with_100k_groups(spark):
    rng = Random(3)
    rows = [(n, f"g{n}", int(rng.lognormvariate(6, 1.2))) for n in range(100_000)]
    assert_matches_sequential(spark, rows, 40)


def test_matches_sequential_with_skewed_groups_and_sizes(
    spark, tiny_segments, no_broadcasts
):
    rng = Random(2)
    rows = [
        (n, f"g{n}" if n % 3 else "hot", rng.randint(1, 50) if n % 2 else 16)
        for n in range(6000)
    ]
    assert_matches_sequential(spark, rows, 6)


def test_nulls_and_duplicates_round_trip_through_parquet(spark, tmp_path):
    rows = [(1, "a", 5), (1, "a", 5), (None, None, None), (2, None, 3), (3, "b", 10)]
    result_df = run_assign_shards(spark, rows, 5)
    assert validated_shard_loads(collect_placements(result_df), 5) == [10, 10, 3, 0, 0]
    write_shards(result_df, output_dir := str(tmp_path / "shards"))
    written_df = spark.read.parquet(output_dir)
    assert collect_sorted(
        written_df, "group", "size", "shard", "slot"
    ) == collect_placements(result_df)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert run_assign_shards(spark, [], 3).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        run_assign_shards(spark, [], 0)


def test_job_balances_sample_corpus(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    texts = dict(
        collect_sorted(jobs.read_table(spark, input_dir, "documents"), "doc_id", "text")
    )
    rows = jobs.balanced_shards(spark, input_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    loads = validated_shard_loads(
        [(texts[row.doc_id], row.size, row.shard, row.slot) for row in rows], 40
    )
    assert max(loads) < 1.01 * min(loads)


def test_job_handles_null_empty_and_long_texts(spark, tmp_path):
    texts = [None, "", "é" * 2_000_000, "same", "same"]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = jobs.balanced_shards(spark, str(tmp_path))
    assert collect_sorted(result_df, "doc_id", "size", "shard", "slot") == [
        (0, 16, 2, 0),
        (1, 16, 2, 1),
        (2, 4_000_016, 0, 0),
        (3, 20, 1, 0),
        (4, 20, 1, 1),
    ]
