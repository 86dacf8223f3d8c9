"""Update the stock price history (SCD Type 2) from the latest trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.functions.decimals import MONEY, divide_rounded
from shareledger.plans.selections import LISTING_KEY, TRADE_ORDER, priced_trades
from shareledger.sources.ledger import Ledger
from shareledger.sources.schemas import conform_to_schema
from shareledger.sources.scratch import materialize


def price_updates(ledger: Ledger) -> DataFrame:
    """Return each listing's latest trade `price` and its time, if newer than the price history."""
    latest_trades = (
        priced_trades(ledger.trade)
        .groupBy(*LISTING_KEY)
        .agg(F.max(F.struct(*TRADE_ORDER, "price_total", "shares")).alias("trade"))
    )
    last_posted = ledger.stock_price.groupBy(*LISTING_KEY).agg(
        F.max("time_start").alias("last_posted")
    )
    trade_time = F.col("trade.transaction_time")
    price = divide_rounded(F.col("trade.price_total"), F.col("trade.shares")).try_cast(
        MONEY
    )
    return (
        latest_trades.join(ledger.stock_listing, LISTING_KEY, "left_semi")
        .join(last_posted, LISTING_KEY, "left")
        .filter(F.col("last_posted").isNull() | (trade_time > F.col("last_posted")))
        .select(*LISTING_KEY, price.alias("price"), trade_time.alias("time_start"))
        .filter(F.col("price").isNotNull())
    )


def merged_price_history(ledger: Ledger) -> DataFrame:
    """Return the deduplicated price history with superseded rows closed and updates appended."""
    updates = materialize(price_updates(ledger))
    end_times = updates.select(*LISTING_KEY, F.col("time_start").alias("superseded_at"))
    history = ledger.stock_price.join(end_times, LISTING_KEY, "left").withColumn(
        "time_end", F.coalesce("time_end", "superseded_at")
    )
    return (
        conform_to_schema("stock_price", history)
        .distinct()
        .union(conform_to_schema("stock_price", updates))
    )
