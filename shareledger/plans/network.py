"""Analysis of the seller-to-buyer trade graph: trader centrality and circular trade detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.functions.times import day_of
from shareledger.operators.joins import join_summary
from shareledger.operators.pagerank import page_rank
from shareledger.plans.selections import (
    trades_between_distinct_holders,
    market_trades,
    on_exchange_trades,
)
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize

# A lot groups trades by stock and quantity over the two-day window starting on `first_day`.
# That window covers any cycle that starts on `first_day`.
_LOT_KEY = ["stock_id", "shares", "first_day"]
# Period length for the trade count prefilter. Multi-day periods mean few trades are counted twice.
_PERIOD_DAYS = 7


def trader_centrality(ledger: Ledger) -> DataFrame:
    """Compute each holder's PageRank, treating each on-exchange trade as a seller-to-buyer edge."""
    edges = trades_between_distinct_holders(on_exchange_trades(ledger.trade)).select(
        "seller_id", "buyer_id"
    )
    return page_rank(edges.toDF("source", "target")).toDF("shareholder_id", "score")


def circular_trades(ledger: Ledger) -> DataFrame:
    """Find trade cycles (A -> B -> C -> A) of the same stock and quantity within 24 hours.

    Cycles are detected on the holder graph, where repeated trades collapse into one edge, and then
    joined back to trades. This avoids a cross product of a dealer's purchases and sales.
    """
    legs = _pass_through_legs(
        trades_between_distinct_holders(market_trades(ledger.trade))
    )
    first_ts, second_ts, third_ts = (
        F.col(f"{edge}_time") for edge in ("first", "second", "third")
    )
    deadline = first_ts + F.expr("INTERVAL 24 HOURS")
    one_hop_paths = _join_link_trades(_find_holder_cycles(legs), legs, "first").filter(
        (day_of("first_time") == F.col("first_day"))
        & (first_ts < F.col("second.latest"))
        & (F.col("third.earliest") <= deadline)
    )
    two_hop_paths = _join_link_trades(one_hop_paths, legs, "second").filter(
        (first_ts < second_ts) & (second_ts < F.least("third.latest", deadline))
    )
    cycles = _join_link_trades(two_hop_paths, legs, "third").filter(
        (second_ts < third_ts) & (third_ts <= deadline)
    )
    return cycles.select(
        "first_trade_id",
        "second_trade_id",
        "third_trade_id",
        "stock_id",
        "shares",
        F.col("first.seller_id").alias("origin_id"),
    )


def _repeated_legs(trades: DataFrame) -> DataFrame:
    """Explode each trade into its two overlapping lots.

    Lots are dropped if their stock and quantity have fewer than three trades in the period.
    """
    trade_date = day_of("transaction_time")
    group_key = ["stock_id", "shares", "period"]
    window_starts = [trade_date, F.date_sub(trade_date, 1)]

    def to_period(window_start: Column) -> Column:
        return F.floor(F.unix_date(window_start) / _PERIOD_DAYS)

    periods = F.array_distinct(F.array(*map(to_period, window_starts)))
    period_trades = trades.drop("stock_ex_id", "price_total").withColumn(
        "period", F.explode(periods)
    )
    candidate_groups = (
        period_trades.groupBy(*group_key).count().filter(F.col("count") >= 3)
    )
    return (
        materialize(
            join_summary(period_trades, candidate_groups, group_key, "left_semi")
        )
        .withColumn("first_day", F.explode(F.array(*window_starts)))
        .filter(to_period(F.col("first_day")) == F.col("period"))
    )


def _pass_through_legs(trades: DataFrame) -> DataFrame:
    """Keep trades whose counterparties each both buy and sell within the lot.

    `rising` is true if the buyer has more trades than the seller, with ties broken by holder ID.
    """
    legs = _repeated_legs(trades)
    intermediaries = materialize(
        legs.selectExpr(
            *_LOT_KEY, "stack(2, buyer_id, true, seller_id, false) AS (holder_id, buys)"
        )
        .groupBy(*_LOT_KEY, "holder_id")
        .agg(F.count("*").alias("trades"), F.count_if("buys").alias("purchases"))
        .filter(F.col("purchases").between(1, F.col("trades") - 1))
        .drop("purchases")
    )
    is_ascending = F.expr(
        "(seller_trades, seller_id) < (buyer_trades, buyer_id)"
    ).alias("rising")
    return materialize(
        legs.join(
            intermediaries.toDF(*_LOT_KEY, "seller_id", "seller_trades"),
            [*_LOT_KEY, "seller_id"],
        )
        .join(
            intermediaries.toDF(*_LOT_KEY, "buyer_id", "buyer_trades"),
            [*_LOT_KEY, "buyer_id"],
        )
        .select(
            *_LOT_KEY,
            "seller_id",
            "buyer_id",
            "trade_id",
            "transaction_time",
            is_ascending,
        )
    )


def _find_holder_cycles(legs: DataFrame) -> DataFrame:
    """Find the three-edge cycles in each lot, returning all three rotations of each.

    The search starts from the cycle's lowest-degree holder (by trade count) to limit join fan-out.
    """
    time = F.col("transaction_time")
    edge = F.struct(
        "seller_id",
        "buyer_id",
        F.min(time).alias("earliest"),
        F.max(time).alias("latest"),
    )
    edges = legs.groupBy(*_LOT_KEY, "seller_id", "buyer_id", "rising").agg(
        edge.alias("link")
    )
    in_edges = (
        edges.filter(~F.col("rising")).drop("rising").toDF(*_LOT_KEY, "a", "b", "ab")
    )
    out_edges = (
        edges.filter(F.col("rising")).drop("rising").toDF(*_LOT_KEY, "b", "c", "bc")
    )
    closing_edges = edges.drop("rising").toDF(*_LOT_KEY, "c", "a", "ca")
    return (
        in_edges.join(out_edges, [*_LOT_KEY, "b"])
        .join(closing_edges, [*_LOT_KEY, "c", "a"])
        .selectExpr(
            *_LOT_KEY,
            "stack(3, ab, bc, ca, bc, ca, ab, ca, ab, bc) AS (first, second, third)",
        )
    )


def _join_link_trades(cycles: DataFrame, legs: DataFrame, edge_name: str) -> DataFrame:
    """Join each cycle to all trades on the edge in column `edge_name`."""
    endpoints = {side: F.col(edge_name)[side] for side in ("seller_id", "buyer_id")}
    trades = legs.select(
        *_LOT_KEY,
        *endpoints,
        F.col("trade_id").alias(f"{edge_name}_trade_id"),
        F.col("transaction_time").alias(f"{edge_name}_time"),
    )
    return cycles.withColumns(endpoints).join(trades, [*_LOT_KEY, *endpoints])
