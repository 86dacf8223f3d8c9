"""Skew-resistant running totals and last-value lookups over ordered groups of any size.

A plain window sends each group to one task, and one stock or one dealer may account for a third of
all trades. This module samples the input to pick boundaries that split oversized groups into
segments. The window runs within each segment, and its result is combined with the aggregate of the
group's preceding segments. The rows are shuffled once, and the result does not depend on where the
boundaries fall.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shareledger.session import shuffle_parallelism
from shareledger.sources.scratch import materialize_with_count, materialize_with_metrics

# Session config: a group is split only if its estimated row count exceeds this value.
MIN_SEGMENT_ROWS = "spark.shareledger.minSegmentRows"
_DEFAULT_MIN_SEGMENT_ROWS = 50_000

_SEGMENTS_PER_TASK = 4
_SAMPLES_PER_SEGMENT = 16
# Bounds the size of the sample, the boundaries and the prefix aggregates, regardless of input size.
_MAX_SEGMENTS = 65_536


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of `value` that can be computed per segment and then merged."""

    value: Column
    over_window: Callable[[Column], Column]
    over_segment: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = Window.currentRow


def total(value: Column) -> RunningAggregate:
    """Build an aggregate for the running sum up to and including each row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda values, sort_key: F.sum(values),
        lambda prefix, current: F.coalesce(prefix + current, current, prefix),
    )


def running_max(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum value up to and including each row."""
    return RunningAggregate(
        value, F.max, lambda values, sort_key: F.max(values), F.greatest
    )


def latest(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value up to and including each row."""
    return _last_value(value, Window.currentRow)


def previous_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value before each row."""
    return _last_value(value, -1)


def _last_value(value: Column, frame_end: int) -> RunningAggregate:
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda values, sort_key: F.max_by(values, F.when(values.isNotNull(), sort_key)),
        lambda prefix, current: F.coalesce(current, prefix),
        frame_end,
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add a running aggregate per measure, partitioned by `keys` and sorted ascending by `order`.

    The `order` columns must uniquely identify each row within its group. If `keys` is empty, all
    rows form a single group.
    """
    return Segments(rows, keys, order).running(rows, **measures)


def store_and_run(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Materialize an expensive input before applying `running`, which scans it several times."""
    materialized_df, row_count = materialize_with_count(rows)
    return Segments(materialized_df, keys, order, row_count).running(
        materialized_df, **measures
    )


def run_in_place(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Compute running aggregates with a plain window, for groups known to fit in one task.

    Input that is already partitioned by `keys` is not shuffled.
    """
    return rows.withColumns(_build_window_columns(measures, keys, order))


def count_leading_matches(
    rows: DataFrame,
    array_col: str,
    predicate: Callable[[Column], Column],
    max_length: int,
    into: str,
) -> DataFrame:
    """Add column `into`: the number of leading elements of sorted `array_col` matching `predicate`.

    Uses a binary search with one projection per step, so that it stays in generated code.
    """
    match_count = F.col(into)
    rows = rows.withColumn(into, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        is_match = predicate(F.get(array_col, match_count + (step - 1)))
        rows = rows.withColumn(into, match_count + F.when(is_match, step).otherwise(0))
    return rows


class Segments:
    """Segment boundaries for splitting the oversized groups of a DataFrame.

    Pass a known upper bound as `row_count` to skip a count. `threshold_multiplier` scales
    `MIN_SEGMENT_ROWS`; raise it for operations that are much more expensive on split groups.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        threshold_multiplier: int = 1,
    ):
        self.keys, self.order = list(keys), list(order)
        self._cuts: DataFrame | None = None
        self._most_cuts = 0

        spark = rows.sparkSession
        row_count = rows.count() if row_count is None else row_count
        num_segments = min(
            _SEGMENTS_PER_TASK * shuffle_parallelism(spark), _MAX_SEGMENTS
        )
        min_segment_rows = int(
            spark.conf.get(MIN_SEGMENT_ROWS, str(_DEFAULT_MIN_SEGMENT_ROWS))
        )
        min_segment_rows *= threshold_multiplier
        if row_count > min_segment_rows:
            sampled_df = self._sample_cuts(
                rows, max(row_count / num_segments, min_segment_rows)
            )
            boundaries_df, metrics = materialize_with_metrics(
                sampled_df, most=F.max(F.size("_cuts"))
            )
            if metrics["most"]:
                self._cuts = boundaries_df
                self._most_cuts = metrics["most"]

    @property
    def any_cut(self) -> bool:
        return self._cuts is not None

    def whole_and_cut(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows of unsplit and of split groups. Requires `any_cut` and non-empty keys."""
        return (
            _join_bounded(rows, self._cuts, self.keys, "left_anti"),
            _join_bounded(rows, self._cuts, self.keys, "left_semi"),
        )

    def running(self, rows: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add a running aggregate per measure to any DataFrame with the same keys and order."""
        if not self.any_cut:
            return rows.withColumns(
                _build_window_columns(measures, self.keys, self.order)
            )
        segment_keys = [*self.keys, "_segment"]
        partial_df = self._with_segment(rows).withColumns(
            _build_window_columns(measures, segment_keys, self.order)
        )
        combined_cols = [
            measure.combine(F.col(f"_carried_{name}"), F.col(name)).alias(name)
            for name, measure in measures.items()
        ]
        passthrough_cols = [column for column in rows.columns if column not in measures]
        prefix_df = self._carried(rows, measures)
        return _join_bounded(partial_df, prefix_df, segment_keys, "left").select(
            *passthrough_cols, *combined_cols
        )

    def running_again(
        self, rows: DataFrame, order: Sequence[str], **measures: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates, in any `order`, to an earlier pass's output for the same groups.

        If no group was split, the rows are already partitioned by the keys and are not shuffled.
        """
        if self.any_cut:
            return store_and_run(rows, self.keys, order, **measures)
        return rows.withColumns(_build_window_columns(measures, self.keys, order))

    def _sample_cuts(self, rows: DataFrame, segment_rows: float) -> DataFrame:
        """Sample sorted boundaries about `segment_rows` rows apart for each large group."""
        fraction = min(1.0, _SAMPLES_PER_SEGMENT / segment_rows)
        stride = round(segment_rows * fraction)
        sort_keys = F.sort_array(F.collect_list(F.struct(*self.order)))
        return (
            rows.select(*self.keys, *self.order)
            .sample(fraction, seed=0)
            .groupBy(*self.keys)
            .agg(
                F.filter(sort_keys, lambda _, index: (index + 1) % stride == 0).alias(
                    "_cuts"
                )
            )
            .filter(F.size("_cuts") > 0)
        )

    def _with_segment(self, rows: DataFrame) -> DataFrame:
        """Add each row's segment index: the number of boundaries that precede it in its group."""
        if self.keys:
            rows = _join_bounded(rows, self._cuts, self.keys, "left")
        else:
            rows = rows.withColumn("_cuts", self._cuts.scalar())
        sort_key = F.struct(*self.order)
        segment = F.col("_segment")
        rows = count_leading_matches(
            rows,
            "_cuts",
            lambda boundary: boundary < sort_key,
            self._most_cuts,
            "_segment",
        )
        # Exploding a single-element array leaves the rows unchanged. It stops the optimizer from
        # tracing this join key back through the binary search, at a cost that doubles per step.
        return rows.drop("_cuts").withColumn("_segment", F.explode(F.array(segment)))

    def _carried(
        self, rows: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each segment of a split group, aggregate each measure over all preceding segments."""
        if self.keys:
            rows = _join_bounded(rows, self._cuts, self.keys, "left_semi")
        sort_key = F.struct(*self.order)
        segment_aggs_df = (
            self._with_segment(rows)
            .groupBy(*self.keys, "_segment")
            .agg(
                *[
                    m.over_segment(m.value, sort_key).alias(name)
                    for name, m in measures.items()
                ]
            )
        )
        preceding_window = _build_window_spec(self.keys, ["_segment"]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_cols = [
            measure.over_window(F.col(name))
            .over(preceding_window)
            .alias(f"_carried_{name}")
            for name, measure in measures.items()
        ]
        return segment_aggs_df.select(*self.keys, "_segment", *prefix_cols)


def _build_window_columns(
    measures: dict[str, RunningAggregate],
    partition_cols: Sequence[str],
    order: Sequence[str],
) -> dict[str, Column]:
    window = _build_window_spec(partition_cols, order)
    return {
        name: measure.over_window(measure.value).over(
            window.rowsBetween(Window.unboundedPreceding, measure.frame_end)
        )
        for name, measure in measures.items()
    }


def _build_window_spec(
    partition_cols: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    # `partition_cols` is empty only for inputs known to be small: a table below the segment size,
    # or one aggregate row per segment.
    return Window.partitionBy(*partition_cols).orderBy(*order)


def _join_bounded(
    rows: DataFrame, small_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Broadcast join a table bounded in size by `_MAX_SEGMENTS`, using null-safe key equality."""
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = rows.join(
        F.broadcast(small_df.withColumnsRenamed(key_aliases)), join_conditions, how
    )
    return joined_df.drop(*key_aliases.values())
