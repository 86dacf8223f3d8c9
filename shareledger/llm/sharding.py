"""Balanced sharding that keeps groups intact, using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least loaded shard. Passing billions of groups through a
heap one at a time doesn't scale, but groups of equal size are assigned round-robin over a cycle of
shards that changes only when another shard joins it. So Spark counts the groups of each size, the
heap schedules each size in bulk, and a group's rank within its size gives its position in the
cycle. The result is identical to assigning the groups one at a time.

The scheduling task only processes distinct sizes, and for a total size of n there are fewer than
sqrt(2n) + 1 of them.
"""

import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shareledger.llm.frames import join_lookup, materialize_lookup, configure_session
from shareledger.operators.ordered import Segments, store_and_run, total
from shareledger.sources.scratch import materialize, materialize_with_count

_SCHEDULE_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("size", "first_rank", "cycle", "turn")}
    | {"shard": pa.int32()}
)
_SCHEDULE_BATCH_SIZE = 10_000


def assign_shards(
    df: DataFrame,
    shards: int,
    *,
    group: Column,
    size: Column,
    order: Column,
    into: str = "place",
) -> DataFrame:
    """Add a struct column `into` with each row's `shard` and its `slot` within that shard.

    Both are zero-based, and slots have no gaps. Rows with the same `group` get consecutive slots in
    one shard, sorted by `order`. Shard loads differ by at most the size of the largest group.

    Null is treated as a regular group key, and a null or negative `size` counts as 0. Ties between
    groups of equal size are broken by key, and ties between equally loaded shards by lowest shard
    number. Duplicate rows each get a slot. Some shards stay empty if there are too few groups, and
    empty input produces empty output. Input columns are preserved regardless of their length,
    except that an existing `into` column is replaced.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    configure_session(df.sparkSession)
    keyed_df, row_count = materialize_with_count(
        df.select(
            F.struct("*").alias("row"),
            group.alias("group"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            order.alias("order"),
        )
    )
    cumulative_df = store_and_run(
        _assign_groups_to_shards(keyed_df, shards).withColumn(
            "descending", -F.col("size")
        ),
        ["shard"],
        ["descending", "group"],
        rows_through=total(F.col("rows")),
    )
    first_slot = (F.col("rows_through") - F.col("rows")).alias("slot")
    offsets_df = cumulative_df.select("group", F.struct("shard", first_slot)).toDF(
        "key", "value"
    )
    group_segments = Segments(keyed_df, ["group"], ["order"], row_count)
    numbered_df = group_segments.running(keyed_df, number=total(F.lit(1)))
    assignment = F.struct(
        "first.shard", (F.col("first.slot") + F.col("number") - 1).alias("slot")
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() != into.lower()
    ]
    return join_lookup(numbered_df, F.col("group"), offsets_df, "first").select(
        *passthrough_cols, assignment.alias(into)
    )


def write_shards(
    assigned_df: DataFrame, path: str, assignment_col: str = "place"
) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Each file holds a contiguous range of slots, so a very large shard is written by several tasks.
    """
    flat_df = assigned_df.withColumns(
        {name: F.col(assignment_col)[name] for name in ("shard", "slot")}
    )
    flat_df.drop(assignment_col).orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def plan_shard_cycles(
    size_counts: Iterable[tuple[int, int]], shards: int
) -> Iterator[tuple[int, int, list]]:
    """Plan round-robin shard cycles from (size, group count) pairs sorted by descending size.

    Yields (size, first rank, cycle) tuples. Groups of that size, from the first rank up to that of
    the next cycle, are assigned round-robin to the shards in the cycle.
    """
    heap = [(0, shard) for shard in range(shards)]
    for size, group_count in size_counts:
        assigned = 0
        while remaining := group_count - assigned:
            # Take the least loaded shard and every shard scheduled before its next assignment.
            cycle = [heapq.heappop(heap)]
            next_heap_key = (cycle[0][0] + size, cycle[0][1])
            while heap and heap[0] < next_heap_key and len(cycle) < remaining:
                cycle.append(heapq.heappop(heap))
            rounds = remaining // len(cycle)
            if heap and size:
                (last_load, last_shard), (next_load, next_shard) = cycle[-1], heap[0]
                rounds = min(
                    rounds,
                    (next_load - last_load - (next_shard < last_shard)) // size + 1,
                )
            for load, shard in cycle:
                heapq.heappush(heap, (load + rounds * size, shard))
            yield size, assigned, [shard for _, shard in cycle]
            assigned += rounds * len(cycle)


def _assign_groups_to_shards(keyed_df: DataFrame, shards: int) -> DataFrame:
    """Return each `group` with its total `size`, row count (`rows`) and assigned `shard`."""
    groups_df, group_count = materialize_with_count(
        keyed_df.groupBy("group").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    size_counts_df = (
        groups_df.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    schedule_df = materialize(
        size_counts_df.mapInArrow(
            partial(_iter_schedule_batches, shards), from_arrow_schema(_SCHEDULE_SCHEMA)
        )
    )
    cycles_df = (
        schedule_df.filter(F.col("turn") == 0)
        .groupBy("size")
        .agg(F.collect_list(F.struct("first_rank", "cycle")).alias("cycles"))
    )
    rank = F.col("number") - 1
    group_cycle = F.array_max(
        F.filter("cycles", lambda cycle: cycle.first_rank <= rank)
    )
    return (
        Segments(groups_df, ["size"], ["group"], group_count)
        .running(groups_df, number=total(F.lit(1)))
        .join(materialize_lookup(cycles_df), "size")
        .withColumns(
            {
                "first_rank": group_cycle.first_rank,
                "turn": (rank - group_cycle.first_rank) % group_cycle.cycle,
            }
        )
        .join(
            materialize_lookup(schedule_df.drop("cycle")),
            ["size", "first_rank", "turn"],
        )
        .select("group", "size", "rows", "shard")
    )


def _iter_schedule_batches(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    size_counts = (
        pair for batch in batches for pair in zip(*batch.to_pydict().values())
    )
    schedule_rows = (
        (size, first_rank, len(cycle), position, shard)
        for size, first_rank, cycle in plan_shard_cycles(size_counts, shards)
        for position, shard in enumerate(cycle)
    )
    for chunk in batched(schedule_rows, _SCHEDULE_BATCH_SIZE):
        yield pa.record_batch(list(zip(*chunk)), schema=_SCHEDULE_SCHEMA)
