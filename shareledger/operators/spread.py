"""Repartitioning with a partition count that scales with the row count."""

import math

from pyspark.sql import Column, DataFrame

# Session config: target number of rows per task for `repartition_by_row_count`.
ROWS_PER_TASK = "spark.shareledger.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 400_000


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: str | Column
) -> DataFrame:
    """Repartition by `keys`, using the estimated `row_count` to size partitions to fit in memory.

    Downstream aggregations and windows that include the keys need no further shuffle. When most
    groups have one row, this also avoids a map-side hash table as large as each task's input.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )
    return df.repartition(num_partitions, *keys)
