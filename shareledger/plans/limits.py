"""Regulatory limit reports: short positions relative to share capital, and peak trading volume."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.functions.decimals import SHARE_TOTAL, percent
from shareledger.operators.ranges import moving_totals, overlap_join
from shareledger.plans.accounts import short_position_spells
from shareledger.plans.positions import POSITION_KEY, movements
from shareledger.plans.selections import market_trades
from shareledger.sources.ledger import Ledger


def short_spells_by_authorization(ledger: Ledger) -> DataFrame:
    """Join `short_position_spells` to the overlapping authorizations of the same stock.

    The overlap runs from `overlap_start` to `overlap_end`, which is null if both are open-ended.
    `pct_authorized` is the peak short position over the whole short interval as a percentage of the
    shares authorized during the overlap. Empty or reversed intervals never match.
    """
    overlaps = overlap_join(
        short_position_spells(ledger),
        ledger.shares_authorized,
        ["stock_id"],
        ("start_time", "end_time"),
        ("time_start", "time_end"),
    )
    return overlaps.select(
        *POSITION_KEY,
        "start_trade_id",
        F.col("time_start").alias("authorized_from"),
        "overlap_start",
        "overlap_end",
        percent(-F.col("deepest_balance"), F.col("authorized")).alias("pct_authorized"),
    )


def peak_holder_volume(ledger: Ledger, hours: int = 24) -> DataFrame:
    """Return each holder's peak on-exchange volume over a rolling window of `hours`.

    The peak window ends with a trade at `peak_time` (the earliest on ties). `shares` is the total
    bought and sold in it and `trades` is the trade count. Only trades with a positive share count
    are included, and a self-trade counts once.
    """
    rolling_totals = moving_totals(
        movements(market_trades(ledger.trade)),
        ["shareholder_id"],
        "transaction_time",
        timedelta(hours=hours),
        shares=F.col("shares"),
        trades=F.lit(1),
    )
    peak = F.min(
        F.struct(-F.col("shares").cast(SHARE_TOTAL), "transaction_time", "trades")
    )
    return rolling_totals.groupBy("shareholder_id").agg(
        peak.transaction_time.alias("peak_time"),
        F.max("shares").cast(SHARE_TOTAL).alias("shares"),
        peak.trades.alias("trades"),
    )
