"""Detect misbooked trades and build the corrected trade table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.plans.positions import issuers
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize


def double_booked_trades(ledger: Ledger) -> DataFrame:
    """Return trades that duplicate a lower-id trade in all other columns, with the id to keep."""
    dedup_columns = [column for column in ledger.trade.columns if column != "trade_id"]
    # Counts are partially aggregated before the shuffle, and only duplicate groups reach the join.
    # Using a struct as the join key makes the comparison null-safe.
    duplicate_groups = materialize(
        ledger.trade.groupBy(*dedup_columns)
        .agg(F.min("trade_id").alias("kept_trade_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.struct(*dedup_columns).alias("content"), "kept_trade_id")
    )
    return (
        ledger.trade.withColumn("content", F.struct(*dedup_columns))
        .join(duplicate_groups, "content")
        .filter(F.col("trade_id") != F.col("kept_trade_id"))
        .select("trade_id", "kept_trade_id", "stock_id", "shares")
    )


def remove_trades(trades: DataFrame, trades_to_remove: DataFrame) -> DataFrame:
    """Return `trades` without the rows whose id is in `trades_to_remove`."""
    return trades.join(trades_to_remove, "trade_id", "left_anti")


def repaired_split_trades(ledger: Ledger) -> DataFrame:
    """Return corrected versions of split trades booked with the stock id instead of the issuer id.

    The legacy system booked splits that way, so they never changed the outstanding shares. `side`
    indicates which counterparty was replaced: the seller if it had the stock's id, else the buyer.
    """
    stock = F.col("stock_id")
    issuer = F.col("issuer_id")
    buyer = F.col("buyer_id")
    seller = F.col("seller_id")
    seller_is_stock = seller.eqNullSafe(stock)
    return (
        ledger.trade.filter(
            F.col("stock_ex_id").isNull() & F.col("price_total").isNull()
        )
        .filter(seller_is_stock | (buyer == stock))
        .join(issuers(ledger), "stock_id")
        .filter(~buyer.eqNullSafe(issuer) & ~seller.eqNullSafe(issuer))
        .withColumns(
            {
                "side": F.when(seller_is_stock, "seller").otherwise("buyer"),
                "buyer_id": F.when(seller_is_stock, buyer).otherwise(issuer),
                "seller_id": F.when(seller_is_stock, issuer).otherwise(seller),
            }
        )
        .select(*ledger.trade.columns, "side")
    )


def apply_repairs(trades: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return `trades` with the `repaired` rows upserted by `trade_id`."""
    return remove_trades(trades, repaired).unionByName(repaired.select(*trades.columns))
