"""Price reactions to block trades, computed with a stream-stream join of trades and prices."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.functions.times import time_bucket
from shareledger.plans.selections import (
    BLOCK_TRADE_SHARES,
    LISTING_KEY,
    on_exchange_trades,
)
from shareledger.sources.ledger import Ledger
from shareledger.streaming.base import AppendJob


def block_price_reactions(
    trades: DataFrame,
    prices: DataFrame,
    share_threshold: int = BLOCK_TRADE_SHARES,
    max_delay: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Join trades above `share_threshold` to their listing's prices posted within `max_delay`.

    Postings are deduplicated by listing, time and price, and must have a positive price and come
    strictly after the trade. `price_ratio` is the posted price divided by the trade's unit price.
    Either input may be streaming or static. The time bucket is part of the join key, which spreads
    a skewed listing across tasks and avoids comparing a trade with postings from unrelated days.
    """
    trade_time = F.col("transaction_time")
    posted_at = F.col("posted_at")
    bucket_minutes = math.ceil(max_delay / timedelta(minutes=1))
    trade_bucket = time_bucket(trade_time, bucket_minutes)
    block_trades = (
        on_exchange_trades(trades)
        .filter(F.col("shares") > share_threshold)
        .drop("buyer_id", "seller_id")
        .withColumn("slot", F.explode(F.array(trade_bucket, trade_bucket + 1)))
    )
    postings = (
        prices.filter(F.col("price") > 0)
        .select(*LISTING_KEY, "time_start", "price")
        .toDF(*LISTING_KEY, "posted_at", "posted_price")
        .dropDuplicates()
        .withColumn("slot", time_bucket(posted_at, bucket_minutes))
    )
    market_value = (F.col("posted_price") * F.col("shares")).cast("double")
    trade_value = F.col("price_total")
    return (
        block_trades.join(postings, [*LISTING_KEY, "slot"])
        .filter((trade_time < posted_at) & (posted_at <= trade_time + max_delay))
        .select(
            "trade_id",
            "posted_at",
            "posted_price",
            *LISTING_KEY,
            "transaction_time",
            "shares",
            F.when(trade_value > 0, market_value / trade_value).alias("price_ratio"),
        )
    )


class BlockPriceReactions(AppendJob):
    """Appends each `block_price_reactions` row once, whichever side of the join arrives first.

    Either side can be arbitrarily late, so there is no watermark: block trades and distinct
    postings stay in Spark's on-disk state store. A batch only looks up its own listings and days.
    """

    source_tables = ("trade", "stock_price")
    sink_folder = "reactions"

    def rows(self, ledger: Ledger) -> DataFrame:
        return block_price_reactions(ledger.trade, ledger.stock_price)
