"""Streaming ingestion of validated trades and shareholder registrations into the ledger."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shareledger.changes.holders import PERSON_NAME_COLUMNS, register_direct_holders
from shareledger.changes.ids import get_max_id
from shareledger.plans.positions import issuers
from shareledger.plans.selections import LISTING_KEY
from shareledger.sources.ledger import Ledger, filter_pending_requests
from shareledger.sources.schemas import SCHEMAS, conform_to_schema
from shareledger.sources.scratch import materialize
from shareledger.streaming.base import StoreJob

ACCEPTED = "accepted"


def validate_trades(ledger: Ledger, trades: DataFrame) -> DataFrame:
    """Check referential integrity and add a rejection `reason`, which is null for valid trades.

    The exchange, buyer and seller may be null, but non-null IDs must exist in the ledger.
    """

    def build_lookup(table: DataFrame, flag: str, **key_mapping: str) -> DataFrame:
        columns = [F.col(source).alias(name) for name, source in key_mapping.items()]
        return table.select(*columns, F.lit(True).alias(flag))

    def is_unknown(column: str, flag: str) -> Column:
        return F.col(column).isNotNull() & F.col(flag).isNull()

    reason = (
        F.when(is_unknown("stock_id", "issuer_id"), "unknown_stock")
        .when(is_unknown("stock_ex_id", "exchange"), "unknown_exchange")
        .when(is_unknown("stock_ex_id", "listing"), "not_listed")
        .when(
            is_unknown("buyer_id", "buyer") | is_unknown("seller_id", "seller"),
            "unknown_holder",
        )
    )
    exchanges = build_lookup(
        ledger.stock_exchange, "exchange", stock_ex_id="stock_ex_id"
    )
    listings = build_lookup(
        ledger.stock_listing, "listing", stock_id="stock_id", stock_ex_id="stock_ex_id"
    )
    return (
        trades.join(exchanges, "stock_ex_id", "left")
        .join(issuers(ledger), "stock_id", "left")
        .join(listings, LISTING_KEY, "left")
        .join(
            build_lookup(ledger.shareholder, "buyer", buyer_id="shareholder_id"),
            "buyer_id",
            "left",
        )
        .join(
            build_lookup(ledger.shareholder, "seller", seller_id="shareholder_id"),
            "seller_id",
            "left",
        )
        .select(*trades.columns, reason.alias("reason"))
    )


class TradeIngest(StoreJob):
    """Appends valid trades to `trade`, and invalid ones with their reason to `quarantine`."""

    def commit(self, batch_df: DataFrame, commit_name: str) -> None:
        checked = materialize(validate_trades(self.ledger, batch_df))
        is_valid = F.col("reason").isNull()
        accepted = conform_to_schema("trade", checked.filter(is_valid))
        self.store.commit(
            commit_name,
            append={"trade": accepted, "quarantine": checked.filter(~is_valid)},
        )

    def result(self) -> DataFrame:
        quarantine_schema = StructType(
            [*SCHEMAS["trade"], StructField("reason", StringType())]
        )
        accepted = self.store.read("trade", SCHEMAS["trade"]).withColumn(
            "reason", F.lit(ACCEPTED)
        )
        return accepted.unionByName(
            self.store.read("quarantine", quarantine_schema)
        ).select("trade_id", "stock_id", "shares", F.col("reason").alias("status"))


class HolderRegistrations(StoreJob):
    """Registers one person per request, deduplicating requests within and across batches.

    `out_dir` must be a ledger directory that is open for changes, and `ledger` the ledger in it.
    """

    source_tables = ("ledger_request",)

    def __init__(self, ledger: Ledger, out_dir: str):
        super().__init__(ledger, out_dir)
        # Finding the max ID scans every trade, so do it once at startup rather than per batch.
        self._highest_id = get_max_id(ledger, "shareholder_id")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("kind") == "register_holder").select(
            "request_id", *PERSON_NAME_COLUMNS
        )

    def commit(self, batch_df: DataFrame, commit_name: str) -> None:
        pending_requests = filter_pending_requests(
            self.store, materialize(batch_df, self.spark)
        )
        change = register_direct_holders(
            self.ledger, pending_requests, self._highest_id
        )
        registered_count = change.outcomes.count()
        replace(change, records={"registrations": change.outcomes}).commit_to(
            self.store, commit_name
        )
        self._highest_id += registered_count

    def result(self) -> DataFrame:
        schema = "request_id bigint, shareholder_id bigint, first_name string, last_name string"
        return self.store.read("registrations", StructType.fromDDL(schema))
