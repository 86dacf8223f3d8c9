"""Point-in-time (as-of) joins against versioned history tables.

Versions may overlap, leave gaps or be open-ended, and an older version applies again once a newer
one expires. Joining on the key alone would pair every row with every version. Instead, the history
is flattened into a timeline of changes and bucketed by key and period. Each row matches exactly one
bucket, in a join that Spark can split or broadcast, and finds its version by binary search.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.functions.times import day_of
from shareledger.operators.joins import join_summary, union_all
from shareledger.operators.ordered import count_leading_matches, store_and_run, total
from shareledger.sources.scratch import materialize, materialize_with_metrics


def join_version_as_of(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    value: str,
    period_of: Callable[[Column], Column] = day_of,
) -> DataFrame:
    """Add the `time_start` and `value` of the version valid at each row's `at` timestamp.

    A version is valid over [`time_start`, `time_end`), or indefinitely if `time_end` is null.
    Overlaps are resolved by latest start, then highest value. If no version matches, both columns
    are null. `period_of` must preserve time order. It does not affect the result, but a key's
    changes within one period must fit in a single row. `df` is read twice.
    """
    keys = list(keys)
    versions_df = history_df.filter(
        ~(F.col("time_end") <= F.col("time_start")).eqNullSafe(True)
    ).select(
        *keys, "time_start", "time_end", F.struct("time_start", value).alias("_version")
    )
    probe_df = df.withColumn("_period", period_of(F.col(at)))
    buckets_df, metrics = materialize_with_metrics(
        _bucket_timeline_by_period(
            probe_df, _build_timeline(versions_df, keys), keys, period_of
        ),
        longest=F.max(F.size("_changes")),
    )
    indexed_df = count_leading_matches(
        probe_df.join(buckets_df, [*keys, "_period"], "left"),
        "_changes",
        lambda change: change["_time"] <= F.col(at),
        metrics["longest"] or 0,
        into="_passed",
    )
    match_count = F.col("_passed")
    version = F.when(match_count > 0, F.get("_changes", match_count - 1)).otherwise(
        F.col("_opening")
    )
    return indexed_df.withColumn("_found", version).select(
        *df.columns, "_found._version.*"
    )


def _bucket_timeline_by_period(
    probe_df: DataFrame,
    timeline_df: DataFrame,
    keys: list[str],
    period_of: Callable[[Column], Column],
) -> DataFrame:
    """Collect the sorted `_changes` for each key and `_period` in `probe_df`.

    `_opening` holds the last change before the period.
    """
    change = F.struct("_time", "_version").alias("_change")
    entry_dfs = [
        timeline_df.select(*keys, period_of(F.col("_time")).alias("_period"), change),
        probe_df.select(*keys, "_period", F.lit(True).alias("_asked")).distinct(),
    ]
    # Each window partition has only one row per period, even for a hot key.
    period_window = Window.partitionBy(*keys).orderBy("_period")
    preceding_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    last_change = F.try_element_at("_changes", F.lit(-1))
    return (
        union_all(entry_dfs)
        .groupBy(*keys, "_period")
        .agg(
            F.sort_array(F.collect_list("_change")).alias("_changes"),
            F.max("_asked").alias("_asked"),
        )
        .withColumn(
            "_opening", F.last(last_change, ignorenulls=True).over(preceding_window)
        )
        .filter("_asked")
    )


def _build_timeline(versions_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the effective version, or null, from each boundary where a version starts or ends.

    Boundaries are numbered so that each version covers an index range. As in a segment tree, each
    range is split into aligned power-of-two blocks, at most two per size, and each boundary looks
    up its containing block of each size. The cost is O(n log n) regardless of overlap.
    """
    # The end of an open-ended version sorts after all other boundaries.
    start, end = (
        F.struct(F.isnull(column).alias("never"), F.col(column).alias("time"))
        for column in ("time_start", "time_end")
    )
    boundaries_df = versions_df.select(
        *keys, F.explode(F.array(start, end)).alias("_instant")
    )
    numbered_df = materialize(
        store_and_run(
            boundaries_df.distinct(), keys, ["_instant"], _number=total(F.lit(1))
        )
    )
    ranges_df = (
        versions_df.withColumns({"_start": start, "_end": end})
        .join(numbered_df.toDF(*keys, "_start", "_from"), [*keys, "_start"])
        .join(numbered_df.toDF(*keys, "_end", "_until"), [*keys, "_end"])
    )

    max_level = F.length(F.bin(F.col("_until") - F.col("_from"))) - 1
    start_block = F.expr("shiftright(_from - 1, _level) + 1")
    stop_block = F.expr("shiftright(_until, _level)")
    # An outer block is needed at its level only if its parent block extends beyond the range.
    outer_blocks = F.array(
        F.when(start_block % 2 == 1, start_block),
        F.when(stop_block % 2 == 1, stop_block - 1),
    )
    blocks_df = materialize(
        ranges_df.withColumn("_level", F.explode(F.sequence(F.lit(0), max_level)))
        .filter(start_block < stop_block)
        .select(*keys, "_level", "_version", F.explode(outer_blocks).alias("_block"))
        .filter(F.col("_block").isNotNull())
        .groupBy(*keys, "_level", "_block")
        .agg(F.max("_version").alias("_version"))
    )
    return (
        join_summary(numbered_df, blocks_df.select(*keys, "_level").distinct(), keys)
        .withColumn("_block", F.expr("shiftright(_number, _level)"))
        .join(blocks_df, [*keys, "_level", "_block"], "left")
        .filter(~F.col("_instant.never"))
        .groupBy(*keys, F.col("_instant.time").alias("_time"))
        .agg(F.max("_version").alias("_version"))
    )
