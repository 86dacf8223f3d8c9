"""Maintain the holder registers: delete holders by id and merge duplicate direct holders."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shareledger.changes.requests import APPLIED, NOT_FOUND
from shareledger.functions.decimals import zero_if_null
from shareledger.operators.graphs import find_roots
from shareledger.operators.joins import join_summary
from shareledger.plans.positions import POSITION_KEY, movements
from shareledger.sources.files import read_parquet
from shareledger.sources.ledger import Ledger
from shareledger.sources.schemas import DIRECT_HOLDER
from shareledger.sources.scratch import materialize
from shareledger.sources.store import Store

# Ledger tables that store the deletion and merge reports.
REMOVED_HOLDERS = "removed_holder"
MERGED_HOLDERS = "merged_holder"

_REGISTER_TABLES = ["shareholder", "direct_holder", "company"]


class Revision(NamedTuple):
    """A change `report` and the full replacement contents of the affected `tables`."""

    report: DataFrame
    tables: dict[str, DataFrame]


def remove_holders(ledger: Ledger, holder_ids: DataFrame) -> Revision:
    """Delete each `shareholder_id` in `holder_ids` from all three register tables.

    Trades, stocks and other holders with the same name are kept. The report has one row per
    distinct id, with the tables it was deleted from, its orphaned trade count and any stock left
    without an issuer.
    """
    ids = materialize(
        holder_ids.select(F.col("shareholder_id").cast("long")).dropna().distinct()
    )
    report, tables = ids, {}
    for table in _REGISTER_TABLES:
        df, key = ledger[table], f"{table}_id"
        tables[table] = df.join(ids.toDF(key), key, "left_anti")
        existing = df.withColumnRenamed(key, "shareholder_id").withColumn(
            f"from_{table}", F.lit(True)
        )
        report = report.join(existing, "shareholder_id", "left").fillna(
            {f"from_{table}": False}
        )
    trade_counts = movements(ledger.trade).groupBy("shareholder_id").count()
    deletion_flags = [f"from_{table}" for table in _REGISTER_TABLES]
    report = report.join(
        trade_counts.join(ids, "shareholder_id", "left_semi"), "shareholder_id", "left"
    )
    report = report.select(
        "shareholder_id",
        F.when(F.greatest(*deletion_flags), APPLIED)
        .otherwise(NOT_FOUND)
        .alias("status"),
        *deletion_flags,
        zero_if_null("count").alias("orphaned_trades"),
        F.col("stock_id").alias("orphaned_stock_id"),
    )
    return Revision(report, tables)


def merge_people(ledger: Ledger, duplicates: DataFrame) -> Revision:
    """Merge each `direct_holder_id` in `duplicates` into the root of its `matched_id` chain.

    Each duplicate's trades are reassigned to that survivor, and its id is deleted from the
    registers. The report maps each duplicate to its `survivor_id`, with counts of `trades_moved`
    and post-merge `survivor_positions`.
    """
    edges = materialize(
        duplicates.select("direct_holder_id", "matched_id").toDF("node", "parent")
    )
    survivor_map = find_roots(edges).dropna().select("node", "root")
    trades = ledger.trade
    for side in ("buyer_id", "seller_id"):
        trades = trades.join(survivor_map.toDF(side, "survivor_id"), side, "left")
        trades = trades.withColumn(side, F.coalesce("survivor_id", side)).drop(
            "survivor_id"
        )

    merged_ids, survivor_ids = (
        survivor_map.select(F.col(c).alias("shareholder_id")) for c in ("node", "root")
    )
    unregistered = survivor_ids.distinct().join(
        ledger.shareholder, "shareholder_id", "left_anti"
    )
    tables = {
        "trade": trades.select(*ledger.trade.columns),
        "direct_holder": ledger.direct_holder.join(
            merged_ids.toDF("direct_holder_id"), "direct_holder_id", "left_anti"
        ),
        "shareholder": ledger.shareholder.join(
            merged_ids, "shareholder_id", "left_anti"
        ).unionByName(unregistered.withColumn("type", F.lit(DIRECT_HOLDER))),
    }
    return Revision(
        _build_merge_report(ledger, survivor_map.toDF("shareholder_id", "survivor_id")),
        tables,
    )


def issued_holder_ids(store: Store) -> DataFrame:
    """Return every `shareholder_id` issued by a ledger store, with its `request_id` and `type`.

    `state` is 'merged' (into `survivor_id`), 'deleted' (by id) or otherwise 'live'.
    """
    issued = read_parquet(
        store.spark,
        store.appended_paths("shareholder"),
        StructType.fromDDL("shareholder_id long, request_id long, type string"),
    )
    merged_schema = StructType.fromDDL("direct_holder_id long, survivor_id long")
    merged = store.read(MERGED_HOLDERS, merged_schema)
    removed = store.read(
        REMOVED_HOLDERS, StructType.fromDDL("shareholder_id long, status string")
    )
    state = (
        F.when(F.col("survivor_id").isNotNull(), "merged")
        .when(F.col("status").isNotNull(), "deleted")
        .otherwise("live")
    )
    return (
        issued.join(
            merged.toDF("shareholder_id", "survivor_id"), "shareholder_id", "left"
        )
        .join(removed.filter(F.col("status") == APPLIED), "shareholder_id", "left")
        .select(*issued.columns, state.alias("state"), "survivor_id")
    )


def _build_merge_report(ledger: Ledger, survivor_map: DataFrame) -> DataFrame:
    affected_holders = materialize(
        survivor_map.union(survivor_map.select("survivor_id", "survivor_id").distinct())
    )
    # When few holders are affected, Spark pushes the semi-join below the aggregation.
    accounts = materialize(
        movements(ledger.trade)
        .groupBy(*POSITION_KEY)
        .agg(F.sum("share_change").alias("shares"), F.count("*").alias("trades"))
        .join(affected_holders, "shareholder_id", "left_semi")
    )
    trade_counts = accounts.groupBy("shareholder_id").agg(
        F.sum("trades").alias("trades")
    )
    position_counts = (
        accounts.join(affected_holders, "shareholder_id")
        .groupBy("survivor_id", "stock_id")
        .agg(F.sum("shares").alias("shares"))
        .groupBy("survivor_id")
        .agg(F.count_if(F.col("shares") != 0).alias("positions"))
    )
    with_trade_counts = survivor_map.join(trade_counts, "shareholder_id", "left")
    return join_summary(
        with_trade_counts, position_counts, "survivor_id", "left"
    ).select(
        F.col("shareholder_id").alias("direct_holder_id"),
        "survivor_id",
        zero_if_null("trades").alias("trades_moved"),
        zero_if_null("positions").alias("survivor_positions"),
    )
