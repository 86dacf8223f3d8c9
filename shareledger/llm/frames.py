"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shareledger.session import BATCH_DEFAULTS, apply_defaults, set_worker_pythonpath
from shareledger.sources.scratch import materialize_with_metrics

# A Python worker needs roughly 20 times the Arrow batch size in memory.
CORPUS_DEFAULTS = BATCH_DEFAULTS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)
}

# Session config: the maximum measured size, in bytes, at which a lookup table is broadcast.
MAX_BROADCAST_BYTES = "spark.shareledger.llm.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48

_HASH_RANGE = 1 << 48


def configure_session(spark: SparkSession) -> None:
    """Apply defaults for small batches and skew join handling, and set the worker PYTHONPATH."""
    apply_defaults(spark, CORPUS_DEFAULTS)
    set_worker_pythonpath(spark)


def sanitize_text(column: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table, hinting a broadcast join if small and sort-merge otherwise."""
    row_bytes = (
        F.octet_length(F.struct(*df.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    )
    materialized_df, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
    max_bytes = df.sparkSession.conf.get(
        MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BROADCAST_BYTES)
    )
    return materialized_df.hint(
        "broadcast" if (metrics["size"] or 0) <= int(max_bytes) else "merge"
    )


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join `lookup_df` on `key`, adding its `value` as `output_col` (null if unmatched).

    The join is null-safe. If `lookup_df` is too large to broadcast, both sides are read directly
    from a shuffle, so that adaptive query execution can split a skewed key across tasks.
    """
    key_name = unique_column_name(df, "_lookup_key")
    value_name = unique_column_name(df, "_lookup_value")
    hinted_df = materialize_lookup(
        lookup_df.select("key", "value").toDF(key_name, value_name)
    )
    joined_df = df.join(hinted_df, key.eqNullSafe(F.col(key_name)), "left")
    return joined_df.withColumn(output_col, F.col(value_name)).drop(
        key_name, value_name
    )


def bounded_sample(
    df: DataFrame, hash_cols: list[str], row_count: int, max_rows: int
) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `max_rows` of the `row_count` rows."""
    row_hash = F.pmod(F.xxhash64(*hash_cols, F.lit("sample")), F.lit(_HASH_RANGE))
    # Pre-filter so that each task does not send a full `max_rows` rows to the final limit.
    fraction = min(1.0, (1.1 * max_rows + 50) / max(row_count, 1))
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE))
        .orderBy(row_hash)
        .limit(max_rows)
    )
