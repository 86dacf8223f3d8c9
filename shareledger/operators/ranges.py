"""Time range joins and sliding-window sums that scale linearly under heavy key skew."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.functions.times import to_micros
from shareledger.operators.joins import union_all
from shareledger.operators.ordered import store_and_run, total

# Bins are 2**bits microseconds wide: from about ten hours to more than the full timestamp range.
_BIN_BITS = range(35, 64, 4)
_OPEN_END = 1 << 62


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_range: tuple[str, str],
    right_range: tuple[str, str],
) -> DataFrame:
    """Join rows with equal `keys` and overlapping ranges, adding `overlap_start` and `overlap_end`.

    Each range is a pair of columns defining a half-open interval [start, end). A null end is
    unbounded, and an empty or inverted range matches nothing.

    Joining on the keys alone would produce a Cartesian product per key. Instead, each range is
    assigned to one or two home bins at the narrowest bin width that covers its length, and is
    replicated to the bins it intersects at every wider width. Two ranges are compared only in the
    longer one's home bins, so each row is replicated only a few times regardless of range length.
    """
    candidate_pairs = _assign_bins(left, left_range, "_left", True).join(
        _assign_bins(right, right_range, "_right", False),
        [*keys, "_bits", "_left_is_home", "_bin"],
    )
    first = F.greatest("_left.first", "_right.first")
    last = F.least("_left.last", "_right.last")
    (left_start, left_end), (right_start, right_end) = left_range, right_range
    return (
        # Two ranges may share two bins. Deduplicate by keeping the bin where their overlap starts.
        candidate_pairs.filter((first <= last) & (_bin_index(first) == F.col("_bin")))
        .withColumn("overlap_start", F.greatest(left_start, right_start))
        .withColumn("overlap_end", F.least(left_end, right_end))
        .drop("_left", "_right", "_bits", "_left_is_home", "_bin")
    )


def moving_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    **values: Column
) -> DataFrame:
    """Sum each value over a trailing window of `duration`, per group and distinct `time_col`.

    The window includes its end but not its start. A range frame would need a whole group in one
    task, so this uses a running total that adds each value at its timestamp and subtracts it
    `duration` later.
    """
    increments = df.groupBy(*keys, time_col).agg(
        *[F.sum(v).alias(name) for name, v in values.items()]
    )
    decrements = increments.withColumns(
        {time_col: F.col(time_col) + duration} | {n: -F.col(n) for n in values}
    )
    events = union_all([increments.withColumn("_enters", F.lit(True)), decrements])
    measures = {name: total(F.col(name)) for name in values}
    running_totals = store_and_run(events, keys, [time_col, "_enters"], **measures)
    return running_totals.filter("_enters").drop("_enters")


def _assign_bins(
    df: DataFrame, range_cols: tuple[str, str], interval_col: str, is_left: bool
) -> DataFrame:
    start, end = map(to_micros, range_cols)
    interval = F.struct(
        start.alias("first"), F.coalesce(end - 1, F.lit(_OPEN_END)).alias("last")
    )
    first = F.col(interval_col)["first"]
    last = F.col(interval_col)["last"]
    bits = F.col("_bits")
    home_bits = F.coalesce(
        *[F.when(F.shiftright(last - first, n) == 0, n) for n in _BIN_BITS]
    )
    # Tie-break: ranges with the same home bin width are matched in the left range's home bins.
    home_width_flags = F.lit([True] if is_left else [True, False])
    left_is_home = F.when(bits == home_bits, home_width_flags).otherwise(
        F.lit([not is_left])
    )
    bin_levels = F.sequence(home_bits, F.lit(_BIN_BITS[-1]), F.lit(_BIN_BITS.step))
    return (
        df.withColumn(interval_col, interval)
        .filter(first <= last)
        .withColumn("_bits", F.explode(bin_levels))
        .withColumn("_left_is_home", F.explode(left_is_home))
        .withColumn("_bin", F.explode(F.sequence(_bin_index(first), _bin_index(last))))
    )


def _bin_index(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("_bits"))
