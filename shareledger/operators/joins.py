"""Joins that stay balanced when the join key is skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `summary` that was already grouped or joined on the same join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. The summary is already partitioned by the key, so the key is wrapped in an equivalent
    expression to force that shuffle. Spark can still broadcast a summary that is small at runtime.
    """
    key_aliases = {
        key: f"_summary_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    join_conditions = [
        F.col(key) == F.greatest(alias, alias) for key, alias in key_aliases.items()
    ]
    return rows.join(
        summary.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
