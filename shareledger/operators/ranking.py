"""Ranking that preserves ties without shuffling a whole group, or all tied rows, to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shareledger.operators.joins import join_summary
from shareledger.operators.ordered import store_and_run, total


def filter_to_max(df: DataFrame, value_col: str, per: Sequence[str] = ()) -> DataFrame:
    """Return all rows with the maximum `value_col`, either overall or within each `per` group."""
    if not per:
        return df.filter(F.col(value_col) == df.agg(F.max(value_col)).scalar())
    max_values = df.groupBy(*per).agg(F.max(value_col).alias(value_col))
    return join_summary(df, max_values, [*per, value_col], "left_semi").select(
        *df.columns
    )


def keep_top_ranks(
    df: DataFrame, value_col: str, per: Sequence[str], max_rank: int, rank_col: str
) -> DataFrame:
    """Add `rank_col` per group by descending value and keep ranks up to `max_rank`, with ties."""
    rank_window = Window.partitionBy(*per).orderBy(F.desc(value_col))
    # Spark applies the row-number limit before the shuffle, so each task sends `max_rank` values.
    top_values = (
        df.groupBy(*per, value_col)
        .agg(F.count("*").alias("_tied"))
        .withColumn("_place", F.row_number().over(rank_window))
        .filter(F.col("_place") <= max_rank)
        .withColumn(rank_col, F.sum("_tied").over(rank_window) - F.col("_tied") + 1)
        .filter(F.col(rank_col) <= max_rank)
        .select(*per, value_col, F.col(rank_col).cast("int"))
    )
    return join_summary(df, top_values, [*per, value_col])


def with_overall_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`: one plus the number of rows with a greater value, or null for null values."""
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count("*").alias("_tied"))
        .withColumn("_descending", -F.col(value_col))
    )
    ranks = store_and_run(
        value_counts, [], ["_descending"], _through=total(F.col("_tied"))
    ).select(value_col, (F.col("_through") - F.col("_tied") + 1).alias(rank_col))
    return join_summary(df, ranks, value_col, "left").select(*df.columns, rank_col)
