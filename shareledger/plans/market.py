"""Price, turnover and settlement reports for on-exchange trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.functions.decimals import (
    CONVERTED,
    MONEY,
    MONEY_TOTAL,
    RATE,
    SHARE_TOTAL,
    divide_rounded,
    from_units,
    to_units,
)
from shareledger.functions.times import day_of, month_start
from shareledger.operators.intervals import join_version_as_of
from shareledger.operators.spread import repartition_by_row_count
from shareledger.plans.currencies import (
    chained_rates,
    join_exchange_currency,
    join_quoted_rate,
)
from shareledger.plans.positions import movements
from shareledger.plans.selections import (
    LISTING_KEY,
    TRADE_ORDER,
    trades_between_distinct_holders,
    on_exchange_trades,
    priced_trades,
)
from shareledger.sources.ledger import Ledger


def _trade_date() -> Column:
    return day_of("transaction_time").alias("trade_date")


def _converted_units(amount_col: str) -> Column:
    """Return the exact product of `amount_col` and `exchange_rate`, in units of 1e-8."""
    return to_units(F.col(amount_col), MONEY.scale) * to_units(
        F.col("exchange_rate"), RATE.scale
    )


def daily_price_bars(ledger: Ledger) -> DataFrame:
    """Compute OHLCV bars and the volume-weighted average price per stock, exchange and day."""
    price = F.col("price_total").cast("double") / F.col("shares")
    sort_key = F.struct(*TRADE_ORDER)
    vwap = F.sum("price_total").cast("double") / F.sum("shares")
    return (
        priced_trades(ledger.trade)
        .groupBy(*LISTING_KEY, _trade_date())
        .agg(
            F.min_by(price, sort_key).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            F.max_by(price, sort_key).alias("close_price"),
            F.count("*").alias("trades"),
            F.sum("shares").alias("volume"),
            # Clamp: floating-point error could push the average of equal prices out of range.
            F.least(F.greatest(vwap, F.min(price)), F.max(price)).alias(
                "average_price"
            ),
        )
    )


def trades_at_quoted_price(ledger: Ledger) -> DataFrame:
    """Return each on-exchange trade's as-of quoted price and its ratio of paid to quoted price."""
    quoted_trades = join_version_as_of(
        on_exchange_trades(ledger.trade).drop("buyer_id", "seller_id"),
        ledger.stock_price.filter(F.col("price").isNotNull()),
        LISTING_KEY,
        at="transaction_time",
        value="price",
    )
    quoted_value = F.col("shares").cast("double") * F.col("price")
    return quoted_trades.select(
        "trade_id",
        F.col("price").alias("quoted_price"),
        F.col("time_start").alias("quote_start"),
        F.try_divide("price_total", quoted_value).alias("price_ratio"),
    )


def exchange_turnover_rollup(ledger: Ledger) -> DataFrame:
    """Roll up trades, shares and turnover in the reporting currency by exchange and month.

    A null month marks an exchange subtotal and a null exchange marks the grand total. Each row's
    turnover is summed exactly and rounded once.
    """
    monthly_totals = (
        on_exchange_trades(ledger.trade)
        .groupBy("stock_ex_id", month_start("transaction_time").alias("month_start"))
        .agg(
            F.count("*").alias("trades"),
            F.sum("shares").alias("shares"),
            F.count("price_total").alias("priced"),
            F.sum("price_total").alias("local_turnover"),
        )
    )
    valued_count = F.when(
        F.col("exchange_rate").isNotNull(), F.col("priced")
    ).otherwise(0)
    turnover = from_units(
        F.sum(_converted_units("local_turnover")), CONVERTED.scale, MONEY.scale
    )
    return (
        join_quoted_rate(ledger, monthly_totals, "left")
        .join(ledger.stock_exchange, "stock_ex_id", "left_semi")
        .rollup(F.col("stock_ex_id"), F.col("month_start"))
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("shares").cast(SHARE_TOTAL).alias("shares"),
            F.sum(F.col("trades") - valued_count).alias("unvalued_trades"),
            turnover.cast(MONEY_TOTAL).alias("turnover"),
        )
    )


def chained_currency_turnover(ledger: Ledger) -> DataFrame:
    """Compute reporting-currency turnover per stock and exchange, chaining rates where needed."""
    local_turnover = (
        on_exchange_trades(ledger.trade)
        .filter(F.col("price_total").isNotNull())
        .groupBy(*LISTING_KEY)
        .agg(F.sum("price_total").alias("local_turnover"))
    )
    turnover = (F.col("local_turnover") * F.col("rate")).alias("turnover")
    return (
        join_exchange_currency(ledger, local_turnover)
        .join(chained_rates(ledger), "currency_id", "left")
        .select(*LISTING_KEY, "local_turnover", "hops", "rate", turnover)
    )


def cross_listing_spreads(ledger: Ledger) -> DataFrame:
    """Return each stock's daily lowest and highest converted price across its listing exchanges."""
    daily_totals = (
        priced_trades(ledger.trade)
        .groupBy(*LISTING_KEY, _trade_date())
        .agg(F.sum("price_total").alias("paid"), F.sum("shares").alias("shares"))
        .join(ledger.stock_listing, LISTING_KEY, "left_semi")
    )
    vwap = divide_rounded(
        _converted_units("paid"), to_units(F.col("shares"), CONVERTED.scale)
    )
    price = F.col("price")
    return (
        join_quoted_rate(ledger, daily_totals)
        .withColumn("price", vwap)
        .groupBy("stock_id", "trade_date")
        .agg(
            F.count("*").alias("exchanges"),
            F.min_by("stock_ex_id", F.struct(price, "stock_ex_id")).alias("low_ex_id"),
            F.min(price).alias("low_price"),
            F.min_by("stock_ex_id", F.struct(-price, "stock_ex_id")).alias(
                "high_ex_id"
            ),
            F.max(price).alias("high_price"),
            (F.max(price) - F.min(price)).cast(MONEY_TOTAL).alias("spread"),
        )
        .filter(F.col("exchanges") > 1)
    )


def daily_net_settlement(ledger: Ledger) -> DataFrame:
    """Net each holder's on-exchange payments and receipts per day and currency."""
    trades = trades_between_distinct_holders(ledger.trade).filter(
        F.col("price_total").isNotNull()
    )

    def get_side_amount(side_col: str) -> Column:
        matches_side = F.col("shareholder_id") == F.col(side_col)
        return F.when(matches_side, F.col("price_total")).otherwise(0)

    group_keys = ["shareholder_id", "trade_date", "currency_id"]
    legs = movements(join_exchange_currency(ledger, trades)).select(
        "shareholder_id",
        _trade_date(),
        "currency_id",
        get_side_amount("buyer_id").alias("paid"),
        get_side_amount("seller_id").alias("received"),
    )
    return (
        repartition_by_row_count(legs, 2 * ledger.trade.count(), *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("trades"),
            F.sum("paid").alias("paid"),
            F.sum("received").alias("received"),
        )
        .withColumn("net_amount", (F.col("received") - F.col("paid")).cast(MONEY_TOTAL))
    )
