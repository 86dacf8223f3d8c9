"""Approximate aggregations that use bounded-size sketches to avoid large shuffles."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.functions.decimals import SHARES
from shareledger.functions.times import day_of, month_start
from shareledger.plans.positions import movements
from shareledger.plans.selections import (
    BLOCK_TRADE_SHARES,
    market_trades,
    on_exchange_trades,
)
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize

# 2^14 buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14
# Theta sketches are exact up to 2^14 holders and have the same 0.8% standard error above that.
_THETA_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Trade sizes below this have at most 15 digits, so they round-trip through a double exactly.
_MAX_EXACT_DOUBLE = 10**11
# Pre-merge each exchange's sketches in this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def daily_trader_sketches(ledger: Ledger) -> DataFrame:
    """Build a HyperLogLog `sketch` of the holders who traded, per exchange and day."""
    return (
        movements(on_exchange_trades(ledger.trade))
        .groupBy("stock_ex_id", day_of("transaction_time").alias("trade_date"))
        .agg(F.hll_sketch_agg("shareholder_id", _HLL_BITS).alias("sketch"))
    )


def approx_active_traders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct holders per exchange and month using only `daily_trader_sketches`.

    A null month marks an exchange's all-time total, and a null exchange marks the grand total.
    """
    return (
        sketches.withColumn("month_start", month_start("trade_date"))
        .rollup("stock_ex_id", "month_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_holders"))
    )


def approx_shared_traders(ledger: Ledger) -> DataFrame:
    """Estimate, for each pair of known exchanges, how many holders have traded on both.

    `stock_ex_id` is the lower ID. The error in `shared_holders` (the intersection) is at most a few
    percent of `combined_holders` (the union). Pairs with no estimated overlap are omitted. Unlike
    HyperLogLog sketches, theta sketches support intersection, so holder rows are never shuffled.
    """
    sketches = materialize(
        movements(on_exchange_trades(ledger.trade))
        .groupBy("stock_ex_id", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.theta_sketch_agg("shareholder_id", _THETA_BITS).alias("sketch"))
        .groupBy("stock_ex_id")
        .agg(F.theta_union_agg("sketch", _THETA_BITS).alias("sketch"))
        .join(ledger.stock_exchange, "stock_ex_id", "left_semi")
    )
    exchange_ids = ledger.stock_exchange.agg(F.collect_list("stock_ex_id")).scalar()
    intersection = F.theta_intersection("sketch", "other_sketch")
    union = F.theta_union("sketch", "other_sketch", _THETA_BITS)
    return (
        sketches.withColumn("other_stock_ex_id", F.explode(exchange_ids))
        .filter(F.col("stock_ex_id") < F.col("other_stock_ex_id"))
        .join(sketches.toDF("other_stock_ex_id", "other_sketch"), "other_stock_ex_id")
        .select(
            "stock_ex_id",
            "other_stock_ex_id",
            F.theta_sketch_estimate(intersection).alias("shared_holders"),
            F.theta_sketch_estimate(union).alias("combined_holders"),
        )
        .filter(F.col("shared_holders") > 0)
    )


def approx_frequent_buyers(ledger: Ledger, min_fraction: float = 0.002) -> DataFrame:
    """Find each exchange's most frequent buyers (heavy hitters), with estimated trade counts.

    Includes every buyer with at least `min_fraction` of the trades, and none with under half that.
    """
    # A frequent-items sketch overcounts by at most 3.5 / max_items_tracked of all trades.
    max_items_tracked = F.lit(math.ceil(3.5 / (min_fraction / 4)))
    top_k = F.lit(math.ceil(2 / min_fraction))
    partial_sketches = (
        on_exchange_trades(ledger.trade)
        .filter(F.col("buyer_id").isNotNull())
        .select("stock_ex_id", "buyer_id")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("stock_ex_id", "merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("buyer_id"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("trades"),
        )
    )
    merged_sketches = partial_sketches.groupBy("stock_ex_id").agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("trades").alias("exchange_trades"),
    )
    top_buyers = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return merged_sketches.select(
        "stock_ex_id",
        F.inline(top_buyers).alias("buyer_id", "estimated_trades"),
        "exchange_trades",
    ).filter(
        F.col("estimated_trades") >= F.col("exchange_trades") * (0.75 * min_fraction)
    )


def approx_trade_size_quantiles(ledger: Ledger) -> DataFrame:
    """Return each stock's trade count, block trade count and approximate p50/p90/p99 trade size."""
    trades = market_trades(ledger.trade).withColumn(
        "size", F.col("shares").cast("double")
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    summary = trades.groupBy("stock_id").agg(
        F.count("*").alias("trades"),
        F.count_if(F.col("shares") > BLOCK_TRADE_SHARES).alias("blocks"),
        F.percentile_approx(
            "size", list(percentiles.values()), _QUANTILE_ACCURACY
        ).alias("sizes"),
    )
    # The sketch stores doubles, so look up the exact decimal for sizes that could lose precision.
    # The extra scan is cheap: Parquet statistics skip every file that has no such size.
    large_sizes = (
        trades.filter(F.col("shares") >= F.lit(_MAX_EXACT_DOUBLE).cast(SHARES))
        .groupBy("stock_id", "size")
        .agg(F.min("shares").alias("booked"))
    )

    def quantile(index: int) -> Column:
        exact_size = F.coalesce("booked", F.col("size").try_cast(SHARES))
        return F.max(F.when(F.col("level") == index, exact_size))

    return (
        summary.select("*", F.posexplode("sizes").alias("level", "size"))
        .join(large_sizes, ["stock_id", "size"], "left")
        .groupBy("stock_id", "trades", "blocks")
        .agg(*[quantile(index).alias(name) for index, name in enumerate(percentiles)])
    )
