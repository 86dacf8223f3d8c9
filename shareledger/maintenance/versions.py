"""Diff two versions of a ledger into an audit trail that can be applied to the older version.

Tables are compared as multisets of whole rows: comparison is null-safe, duplicates are counted and
row order is ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shareledger.operators.joins import union_all
from shareledger.operators.spread import repartition_by_row_count
from shareledger.session import run_concurrently
from shareledger.sources.files import write_missing_tables, read_parquet
from shareledger.sources.ledger import Ledger
from shareledger.sources.schemas import LEDGER_SCHEMAS
from shareledger.sources.scratch import materialize

REMOVED, ADDED = "removed", "added"

# Tables not listed here are keyed by their first column.
_COMPOSITE_KEYS = {
    "shares_authorized": ["stock_id", "time_start"],
    "stock_listing": ["stock_id", "stock_ex_id"],
    "stock_price": ["stock_id", "stock_ex_id", "time_start"],
    "currency_conversion": ["from_currency_id", "to_currency_id"],
}
# Rows are replicated in batches of this size, since the copy count may exceed the array size limit.
_COPIES_PER_STEP = 10_000


class AuditTrail:
    """Each table's removed and added rows, stored in `<folder>/<table>/removed` and `.../added`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def between(
        cls, old_ledger: Ledger, new_ledger: Ledger, folder: str
    ) -> "AuditTrail":
        """Diff all eleven tables and write the audit trail, resuming any interrupted write."""

        def diff_table(table: str) -> dict[str, DataFrame]:
            diff_df = materialize(
                _diff_row_counts(old_ledger[table], new_ledger[table])
            )
            return {
                f"{table}/{REMOVED}": _repeated(diff_df, -F.col("surplus")),
                f"{table}/{ADDED}": _repeated(diff_df, F.col("surplus")),
            }

        table_diffs = run_concurrently(old_ledger.spark, diff_table, LEDGER_SCHEMAS)
        outputs = {
            name: df for table_diff in table_diffs for name, df in table_diff.items()
        }
        write_missing_tables(
            old_ledger.spark,
            outputs,
            folder,
            f"{old_ledger.identity} {new_ledger.identity}",
        )
        return cls(old_ledger.spark, folder)

    def rows(self, table: str, side: str) -> DataFrame:
        """Read the rows `REMOVED` from or `ADDED` to a table, including duplicates."""
        return read_parquet(
            self.spark, [f"{self.folder}/{table}/{side}"], LEDGER_SCHEMAS[table]
        )

    def apply_to(self, old_ledger: Ledger) -> Ledger:
        """Reconstruct the new ledger version by applying the audit trail to the old one."""
        return old_ledger.with_tables(
            **{
                table: old_ledger[table]
                .exceptAll(self.rows(table, REMOVED))
                .union(self.rows(table, ADDED))
                for table in LEDGER_SCHEMAS
            }
        )

    def summary(self, new_ledger: Ledger) -> DataFrame:
        """Return `change`, `rows_removed` and `rows_added` per `table_name` and changed key.

        The key columns are `first_id`, `second_id` and `time_start`, null where not applicable.
        `change` is 'inserted' for a new key, 'deleted' for a removed key and 'updated' otherwise.
        """
        removed = F.col("rows_removed")
        added = F.col("rows_added")
        new_count = F.col("count")
        audit_df = union_all(
            self.rows(table, side).select(
                _build_row_key(table), F.lit(side).alias("side")
            )
            for table in LEDGER_SCHEMAS
            for side in (REMOVED, ADDED)
        )
        keys_df = union_all(
            [
                audit_df,
                *(new_ledger[t].select(_build_row_key(t)) for t in LEDGER_SCHEMAS),
            ]
        )
        changed_df = (
            repartition_by_row_count(keys_df, keys_df.count(), "key")
            .groupBy("key")
            .agg(
                F.count_if(F.col("side") == REMOVED).alias("rows_removed"),
                F.count_if(F.col("side") == ADDED).alias("rows_added"),
                F.count_if(F.col("side").isNull()).alias("count"),
            )
            .filter(removed + added > 0)
        )
        change_type = (
            F.when(new_count == 0, "deleted")
            .when((removed == 0) & (new_count == added), "inserted")
            .otherwise("updated")
        )
        return changed_df.select("key.*", change_type.alias("change"), removed, added)


def _diff_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each row whose count changed, with the new count minus the old as `surplus`.

    Equivalent to `exceptAll` in both directions with a single shuffle. Nearly all rows in a version
    are distinct, so map-side aggregation would only waste memory in the scan tasks.
    """
    signed_dfs = [
        df.withColumn("surplus", F.lit(sign))
        for df, sign in ((old_df, -1), (new_df, 1))
    ]
    combined_df = repartition_by_row_count(
        union_all(signed_dfs), old_df.count() + new_df.count(), *old_df.columns
    )
    diff_df = combined_df.groupBy(*old_df.columns).agg(
        F.sum("surplus").alias("surplus")
    )
    return diff_df.filter(F.col("surplus") != 0)


def _repeated(df: DataFrame, num_copies: Column) -> DataFrame:
    remaining_counts = F.sequence(num_copies, F.lit(1), F.lit(-_COPIES_PER_STEP))
    batch = F.array_repeat(
        F.lit(0), F.least("left", F.lit(_COPIES_PER_STEP)).cast("int")
    )
    batches_df = df.filter(num_copies > 0).withColumn(
        "left", F.explode(remaining_counts)
    )
    return batches_df.withColumn("left", F.explode(batch)).drop("left", "surplus")


def _build_row_key(table: str) -> Column:
    key_columns = _COMPOSITE_KEYS.get(table, LEDGER_SCHEMAS[table].names[:1])
    first_id, second_id = [
        *(F.col(c) for c in key_columns if c != "time_start"),
        F.lit(None),
    ][:2]
    time_start = F.col("time_start") if "time_start" in key_columns else F.lit(None)
    return F.struct(
        F.lit(table).alias("table_name"),
        first_id.alias("first_id"),
        second_id.cast("long").alias("second_id"),
        time_start.cast("timestamp_ntz").alias("time_start"),
    ).alias("key")
