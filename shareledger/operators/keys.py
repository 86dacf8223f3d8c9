"""Surrogate keys for batches of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.operators.ordered import Segments, total


def assign_keys(
    df: DataFrame,
    order_by: Sequence[str],
    last_id: int,
    key_column: str,
    where: Column | bool = True,
    row_count: int | None = None,
) -> DataFrame:
    """Add `key_column` with consecutive ids starting at `last_id + 1`, ordered by `order_by`.

    Rows that don't satisfy `where` get a null and consume no id. `order_by` must uniquely identify
    each row. The ids are then deterministic and independent of partitioning, so task retries and
    reruns assign the same ones. Pass `row_count`, if known, to avoid counting the rows.
    """
    needs_key = F.lit(where)
    segments = Segments(df, [], order_by, row_count)
    numbered_df = segments.running(df, **{key_column: total(needs_key.cast("int"))})
    return numbered_df.withColumn(
        key_column, F.when(needs_key, F.col(key_column) + last_id)
    )
