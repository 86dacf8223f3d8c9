"""Portfolio and company valuations at current prices, in the reporting currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.functions.decimals import (
    CONVERTED,
    MONEY,
    MONEY_TOTAL,
    SHARES,
    from_units,
    to_units,
)
from shareledger.operators.joins import join_summary
from shareledger.operators.ranking import with_overall_rank
from shareledger.plans.currencies import join_quoted_rate
from shareledger.plans.positions import (
    issuer_names,
    outstanding_shares,
    registered_holdings,
)
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize


def latest_unit_values(ledger: Ledger) -> DataFrame:
    """Return the per-share `unit_value` of each stock with an open-ended price and a quoted rate.

    Uses the latest price, breaking ties by lowest `stock_ex_id` and then by highest price.
    """
    current_prices = ledger.stock_price.filter(
        F.col("time_end").isNull() & F.col("price").isNotNull()
    )
    precedence = F.struct("time_start", F.bitwise_not("stock_ex_id"), "price")
    converted_price = (F.col("price") * F.col("exchange_rate")).cast(CONVERTED)
    return (
        join_quoted_rate(ledger, current_prices)
        .groupBy("stock_id")
        .agg(
            F.max_by(converted_price, precedence).alias("unit_value"),
            F.max_by("stock_ex_id", precedence).alias("stock_ex_id"),
        )
    )


def _value_in_units(shares_col: str) -> Column:
    return to_units(F.col(shares_col), SHARES.scale) * to_units(
        F.col("unit_value"), CONVERTED.scale
    )


def _units_to_money(value_units: Column) -> Column:
    return from_units(value_units, SHARES.scale + CONVERTED.scale, MONEY.scale).cast(
        MONEY_TOTAL
    )


def portfolio_valuation(ledger: Ledger) -> DataFrame:
    """Value each registered holder's portfolio, including shorts, rounding only the total."""
    return (
        join_summary(
            registered_holdings(ledger), latest_unit_values(ledger), "stock_id", "left"
        )
        .groupBy("shareholder_id")
        .agg(
            F.count("*").alias("holdings"),
            F.count_if(F.col("unit_value").isNull()).alias("unvalued_holdings"),
            _units_to_money(F.sum(_value_in_units("shares"))).alias("total_value"),
        )
    )


def market_capitalization(ledger: Ledger) -> DataFrame:
    """Compute the value of each company's outstanding shares and its rank among all companies."""
    market_caps = (
        issuer_names(ledger)
        .drop("issuer_id")
        .join(outstanding_shares(ledger), "stock_id", "left")
        .join(latest_unit_values(ledger).drop("stock_ex_id"), "stock_id", "left")
        .withColumn("market_cap", _units_to_money(_value_in_units("outstanding")))
    )
    return with_overall_rank(materialize(market_caps), "market_cap", "cap_rank")
