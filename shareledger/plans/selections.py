"""Trade filters, sort keys and grouping keys shared by the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Trades can be booked late, so the trade ID is only a tiebreaker for equal timestamps.
TRADE_ORDER = ["transaction_time", "trade_id"]
LISTING_KEY = ["stock_id", "stock_ex_id"]

BLOCK_TRADE_SHARES = 50_000


def on_exchange_trades(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null exchange ID, even if it matches no known exchange."""
    return trades.filter(F.col("stock_ex_id").isNotNull())


def market_trades(trades: DataFrame) -> DataFrame:
    """Return the `on_exchange_trades` with a positive share quantity."""
    return on_exchange_trades(trades).filter(F.col("shares") > 0)


def priced_trades(trades: DataFrame) -> DataFrame:
    """Return the `market_trades` with a positive price."""
    return market_trades(trades).filter(F.col("price_total") > 0)


def trades_between_distinct_holders(trades: DataFrame) -> DataFrame:
    """Return trades whose buyer and seller IDs are non-null and different."""
    return trades.filter(F.col("buyer_id") != F.col("seller_id"))
