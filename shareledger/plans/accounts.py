"""Trade-level account history for each holder and stock.

Trades are ordered by time and then by id, so late-arriving trades sort by their transaction time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.functions.decimals import SHARE_TOTAL, SHARES
from shareledger.operators.ordered import (
    Segments,
    latest,
    previous_non_null,
    run_in_place,
    store_and_run,
    total,
)
from shareledger.plans.currencies import join_quoted_rate
from shareledger.plans.positions import (
    POSITION_KEY,
    issuer_positions,
    issuers,
    movements,
    net_issue,
)
from shareledger.plans.selections import TRADE_ORDER
from shareledger.sources.ledger import Ledger


def _segment_accounts(trades: DataFrame) -> Segments:
    return Segments(
        movements(trades), POSITION_KEY, TRADE_ORDER, row_count=2 * trades.count()
    )


def holder_statements(
    ledger: Ledger, *extra_cols: Column, in_place: bool = False
) -> DataFrame:
    """Return every share movement per holder and stock, with the running `balance` after it.

    `extra_cols` are additional columns from the movement's trade. Use `in_place` when each stock is
    known to fit in one task: trades already partitioned by stock are not shuffled again.
    """
    account_segments = None if in_place else _segment_accounts(ledger.trade)
    return _build_statements(ledger.trade, account_segments, *extra_cols)


def _build_statements(
    trades: DataFrame, account_segments: Segments | None, *extra_cols: Column
) -> DataFrame:
    statement_lines = movements(trades).select(
        "shareholder_id",
        "trade_id",
        "stock_id",
        "transaction_time",
        "share_change",
        *extra_cols,
    )
    balance = total(F.col("share_change"))
    if account_segments is None:
        with_balance = run_in_place(
            statement_lines, POSITION_KEY, TRADE_ORDER, balance=balance
        )
    else:
        with_balance = account_segments.running(statement_lines, balance=balance)
    return with_balance.withColumn("balance", F.col("balance").cast(SHARE_TOTAL))


def short_position_spells(ledger: Ledger) -> DataFrame:
    """Return each period in which a holder other than the issuer had a negative balance.

    `end_time` is null if the short position is still open.
    """
    account_segments = _segment_accounts(ledger.trade)
    is_short = F.col("balance") < 0
    was_short = F.col("balance") - F.col("share_change") < 0
    statement_lines = _build_statements(ledger.trade, account_segments).filter(
        is_short | was_short
    )
    opening_trade = latest(F.when(~was_short, F.col("trade_id")))
    short_periods = (
        account_segments.running_again(
            statement_lines, TRADE_ORDER, start_trade_id=opening_trade
        )
        .groupBy(*POSITION_KEY, "start_trade_id")
        .agg(
            F.min("transaction_time").alias("start_time"),
            F.max(F.when(~is_short, F.col("transaction_time"))).alias("end_time"),
            F.min("balance").alias("deepest_balance"),
        )
    )
    return (
        short_periods.join(issuers(ledger), "stock_id")
        .filter(F.col("shareholder_id") != F.col("issuer_id"))
        .select(*short_periods.columns)
    )


def stake_threshold_crossings(ledger: Ledger, percent: int = 5) -> DataFrame:
    """Return trades where a holder's stake reached or fell below `percent` of outstanding shares.

    A stake is evaluated only after the holder's own trades, so a crossing caused by dilution is
    reported at the holder's next trade.
    """

    def meets_threshold(balance: Column, outstanding: Column) -> Column:
        return (outstanding > 0) & (balance * 100 >= outstanding * percent)

    trades = Segments(ledger.trade, ["stock_id"], TRADE_ORDER).running(
        ledger.trade.join(issuers(ledger), "stock_id"), outstanding=total(net_issue())
    )
    legs = movements(trades).filter(F.col("shareholder_id") != F.col("issuer_id"))
    stakes = store_and_run(
        legs.select(*POSITION_KEY, *TRADE_ORDER, "share_change", "outstanding"),
        POSITION_KEY,
        TRADE_ORDER,
        balance=total(F.col("share_change")),
        outstanding_before=previous_non_null(F.col("outstanding")),
    )
    is_substantial = meets_threshold(F.col("balance"), F.col("outstanding"))
    was_substantial = meets_threshold(
        F.col("balance") - F.col("share_change"), F.col("outstanding_before")
    )
    return stakes.filter(is_substantial != was_substantial.eqNullSafe(True)).select(
        "trade_id",
        "shareholder_id",
        "stock_id",
        "transaction_time",
        F.when(is_substantial, "up").otherwise("down").alias("direction"),
        F.col("balance").cast(SHARE_TOTAL),
        F.col("outstanding").cast(SHARE_TOTAL),
    )


def fifo_tax_lots(ledger: Ledger) -> DataFrame:
    """Match each holder's sales to its purchases in FIFO order, with cost and proceeds.

    The nth share sold is matched to the nth share bought, even if the purchase came later. Amounts
    are in the reporting currency, and null for a trade without a price or a quoted rate.

    Each purchase and sale covers a range of the cumulative share count. From the start of any
    range, the latest purchase and the latest sale overlap until either ends, so one ordered pass
    finds all matches without joining sales to purchases.
    """
    account_segments = _segment_accounts(ledger.trade)
    lot = F.struct("trade_id", "until", "unit_value")
    is_buy = F.col("buying")
    overlaps = account_segments.running_again(
        _cumulative_share_ranges(ledger, account_segments),
        ["since", "buying"],
        purchase=latest(F.when(is_buy, lot)),
        sale=latest(F.when(~is_buy, lot)),
    )
    range_start = F.col("since")
    matched_shares = (F.least("purchase.until", "sale.until") - range_start).cast(
        SHARES
    )
    has_overlap = (F.col("purchase.until") > range_start) & (
        F.col("sale.until") > range_start
    )
    return overlaps.filter(has_overlap).select(
        F.col("sale.trade_id").alias("sell_trade_id"),
        F.col("purchase.trade_id").alias("buy_trade_id"),
        *POSITION_KEY,
        matched_shares.alias("shares"),
        (matched_shares * F.col("purchase.unit_value")).alias("cost"),
        (matched_shares * F.col("sale.unit_value")).alias("proceeds"),
    )


def _cumulative_share_ranges(ledger: Ledger, account_segments: Segments) -> DataFrame:
    """Return the holder's cumulative shares bought or sold before and after each buy or sell."""
    shares, is_buy = F.col("shares"), F.col("buying")
    trades = ledger.trade.filter(
        (shares > 0) & ~F.col("buyer_id").eqNullSafe(F.col("seller_id"))
    )
    trade_value = (F.col("price_total") * F.col("exchange_rate")).cast("double")
    valued_trades = join_quoted_rate(ledger, trades, "left").withColumn(
        "unit_value", trade_value / shares
    )
    legs = (
        movements(valued_trades)
        .withColumn("buying", F.col("share_change") > 0)
        .join(issuer_positions(ledger), POSITION_KEY, "left_anti")
    )
    running_totals = account_segments.running(
        legs, bought=total(F.when(is_buy, shares)), sold=total(F.when(~is_buy, shares))
    )
    range_end = (
        F.when(is_buy, F.col("bought")).otherwise(F.col("sold")).cast(SHARE_TOTAL)
    )
    return running_totals.select(
        *POSITION_KEY,
        "buying",
        "trade_id",
        "unit_value",
        (range_end - shares).alias("since"),
        range_end.alias("until"),
    )
