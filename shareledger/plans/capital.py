"""Reports on each stock's share capital and shareholder base over time.

Monthly window partitions have at most one row per calendar month, regardless of trade volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.functions.decimals import SHARE_TOTAL, zero_if_null
from shareledger.functions.times import month_start
from shareledger.operators.intervals import join_version_as_of
from shareledger.operators.ordered import running, total
from shareledger.plans.positions import (
    POSITION_KEY,
    issue_totals,
    issuer_positions,
    issuer_trades,
    issuers,
    movements,
    net_issue,
)
from shareledger.plans.selections import TRADE_ORDER
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize

_STOCK_MONTH_KEY = ["stock_id", "month_start"]


def monthly_outstanding(ledger: Ledger) -> DataFrame:
    """Return monthly issues, buybacks and month-end outstanding and authorized shares per stock."""
    monthly_totals = (
        issuer_trades(ledger)
        .groupBy("stock_id", month_start("transaction_time").alias("month_start"))
        .agg(*issue_totals())
    )
    next_month = F.add_months("month_start", 1).cast("timestamp_ntz")
    monthly_balances = (
        _fill_missing_months(ledger, monthly_totals)
        .withColumn(
            "outstanding",
            _cumulative_sum(F.col("issued") - F.col("bought_back")).cast(SHARE_TOTAL),
        )
        .withColumn("month_end", next_month - F.expr("INTERVAL 1 MICROSECOND"))
    )
    return _with_authorized(ledger, monthly_balances, at="month_end").drop("month_end")


def authorization_breaches(ledger: Ledger) -> DataFrame:
    """Find share issues that had no authorization or left more outstanding than was authorized."""
    trades = running(
        materialize(issuer_trades(ledger).drop("stock_ex_id", "price_total")),
        ["stock_id"],
        TRADE_ORDER,
        outstanding_after=total(net_issue()),
    )
    issues = trades.filter((F.col("shares") > 0) & (net_issue() > 0)).select(
        "trade_id",
        "stock_id",
        "transaction_time",
        F.col("outstanding_after").cast(SHARE_TOTAL),
    )
    return _with_authorized(ledger, issues, at="transaction_time").filter(
        F.col("authorized").isNull()
        | (F.col("outstanding_after") > F.col("authorized"))
    )


def shareholder_base_changes(ledger: Ledger) -> DataFrame:
    """Count month-end `owners` and those who `joined` or `departed`, per stock and month."""
    is_owner = F.col("balance") > 0
    was_owner = F.col("balance") - F.col("change") > 0
    owner_changes = (
        movements(ledger.trade)
        .groupBy(*POSITION_KEY, month_start("transaction_time").alias("month_start"))
        .agg(F.sum("share_change").alias("change"))
        .withColumn("balance", _cumulative_sum(F.col("change"), POSITION_KEY))
        .filter(is_owner != was_owner)
        .join(issuer_positions(ledger), POSITION_KEY, "left_anti")
        .groupBy(*_STOCK_MONTH_KEY)
        .agg(
            F.count_if(is_owner).alias("joined"),
            F.count_if(was_owner).alias("departed"),
        )
    )
    return _fill_missing_months(ledger, owner_changes).select(
        *_STOCK_MONTH_KEY,
        _cumulative_sum(F.col("joined") - F.col("departed")).alias("owners"),
        "joined",
        "departed",
    )


def _cumulative_sum(
    value: Column, partition_by: list[str] | str = "stock_id"
) -> Column:
    return F.sum(value).over(Window.partitionBy(partition_by).orderBy("month_start"))


def _fill_missing_months(ledger: Ledger, metrics: DataFrame) -> DataFrame:
    """Zero-fill missing months in `metrics`, from each stock's first trade to the ledger's last."""
    first_trades = ledger.trade.groupBy("stock_id").agg(
        F.min("transaction_time").alias("first")
    )
    last_month = ledger.trade.agg(F.max("transaction_time").alias("last")).select(
        month_start("last")
    )
    months = F.sequence(
        month_start("first"), F.col("last_month"), F.expr("INTERVAL 1 MONTH")
    )
    calendar = (
        first_trades.join(issuers(ledger), "stock_id")
        .withColumn("last_month", last_month.scalar())
        .select("stock_id", F.explode(months).alias("month_start"))
    )
    filled_cols = {
        name: zero_if_null(name)
        for name in metrics.columns
        if name not in _STOCK_MONTH_KEY
    }
    return calendar.join(metrics, _STOCK_MONTH_KEY, "left").withColumns(filled_cols)


def _with_authorized(ledger: Ledger, df: DataFrame, at: str) -> DataFrame:
    return join_version_as_of(
        materialize(df),
        ledger.shares_authorized,
        ["stock_id"],
        at=at,
        value="authorized",
    ).drop("time_start")
