"""Shared near-duplicate detection helpers: document keys and one representative per component.

Each document has a row with its `key` and the `size` and `fingerprint` of its set. Each distinct
set has a row with its `fingerprint`, `holder`, lowest-id `key` and document count (`copies`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.llm.frames import join_lookup, unique_column_name
from shareledger.operators.joins import join_summary
from shareledger.sources.scratch import materialize


def document_key(id_column: str, text_column: str) -> Column:
    """Combine an id of any type with a text hash to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def min_id_key() -> Column:
    """Return an aggregate that selects the `key` with the lowest id, ordering nulls last."""
    return F.min(F.struct(F.col("key.id").isNull().alias("unnamed"), "key")).key


def select_representatives(sets_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Map each `fingerprint` with near or exact duplicates to its representative's key, `leader`.

    `labels_df` maps each matched holder (`node`) to its `component`.
    """
    components_df = materialize(
        sets_df.join(
            labels_df.select("node", "component"),
            F.col("holder") == F.col("node"),
            "left",
        )
        .filter(F.col("node").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint", "key", F.coalesce("component", "holder").alias("component")
        )
    )
    representatives_df = components_df.groupBy("component").agg(
        min_id_key().alias("leader")
    )
    return join_summary(components_df, representatives_df, "component").select(
        "fingerprint", "leader"
    )


def keep_representatives(
    documents_df: DataFrame,
    key: Column,
    fingerprints_df: DataFrame,
    representatives_df: DataFrame,
) -> DataFrame:
    """Deduplicate documents, keeping one representative per component and all unmatched rows."""
    marker_column = unique_column_name(documents_df, "_leads")
    duplicates_df = (
        fingerprints_df.join(representatives_df, "fingerprint")
        .groupBy("key", (F.col("key") == F.col("leader")).alias("value"))
        .count()
        .filter(~F.col("value") | (F.col("count") > 1))
    )
    marked_df = join_lookup(documents_df, key, duplicates_df, marker_column)
    repeated_representatives_df = marked_df.filter(F.col(marker_column)).withColumn(
        marker_column, key
    )
    unmarked_df = marked_df.filter(F.col(marker_column).isNull()).drop(marker_column)
    return unmarked_df.union(
        repeated_representatives_df.dropDuplicates([marker_column]).drop(marker_column)
    )
