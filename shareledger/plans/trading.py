"""Trading reports: large trades, latest trades and the most traded stocks.

Reports that select a maximum keep all ties and rank before joining to names. A top-ranked row with
no matching name is dropped rather than replaced by the next-ranked row.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.functions.decimals import CONVERTED
from shareledger.functions.times import to_second_text
from shareledger.operators.ranking import filter_to_max
from shareledger.plans.currencies import join_quoted_rate
from shareledger.plans.positions import issuer_names, registered_holdings
from shareledger.plans.selections import (
    BLOCK_TRADE_SHARES,
    LISTING_KEY,
    on_exchange_trades,
)
from shareledger.sources.ledger import Ledger
from shareledger.sources.schemas import REPORTING_CURRENCY_ID
from shareledger.sources.scratch import materialize


def block_trade_notices(
    ledger: Ledger, threshold: int | Decimal = BLOCK_TRADE_SHARES
) -> DataFrame:
    """Return `block_trades` with timestamps. `ledger.trade` may be a streaming DataFrame."""
    exchanges = ledger.stock_exchange.select(
        "stock_ex_id", "currency_id", F.col("symbol").alias("exchange_symbol")
    )
    currencies = ledger.currency.select(
        "currency_id", F.col("symbol").alias("currency_symbol")
    )
    return (
        ledger.trade.filter(F.col("shares") > threshold)
        .join(exchanges, "stock_ex_id")
        .join(currencies, "currency_id")
        .join(ledger.stock_listing, LISTING_KEY)
        .join(issuer_names(ledger), "stock_id")
        .select(
            "trade_id",
            "transaction_time",
            "stock_symbol",
            "company_name",
            "exchange_symbol",
            "shares",
            "price_total",
            "currency_symbol",
        )
    )


def block_trades(
    ledger: Ledger, threshold: int | Decimal = BLOCK_TRADE_SHARES
) -> DataFrame:
    """Return trades of more than `threshold` shares, enriched with company names and symbols.

    Only trades on an exchange that lists the stock are included.
    """
    return block_trade_notices(ledger, threshold).drop("transaction_time")


def last_trade_per_listing(ledger: Ledger, as_written: bool = False) -> DataFrame:
    """Return, per exchange name and ticker, the stock's last trade time anywhere, as a string.

    The legacy report printed the month in place of the minutes and took the maximum string.
    `as_written` reproduces that behavior for migration reconciliation.
    """
    trade_time = F.col("transaction_time")
    latest_time = F.max("latest")
    formatted_time = to_second_text(latest_time)
    if as_written:
        # Legacy strings sort like timestamps with the minutes zeroed, so only format the maximum.
        trade_time = trade_time - F.make_dt_interval(mins=F.minute(trade_time))
        formatted_time = F.regexp_replace(
            formatted_time, r"-(\d\d)(-\d\d \d\d):00:", "-$1$2:$1:"
        )
    latest_trades = ledger.trade.groupBy("stock_id").agg(
        F.max(trade_time).alias("latest")
    )
    return (
        ledger.stock_listing.join(_exchange_names(ledger), "stock_ex_id", "left")
        .join(latest_trades, "stock_id", "left")
        .groupBy("exchange_name", "stock_symbol")
        .agg(formatted_time.alias("last_trade_time"))
        .orderBy(F.asc_nulls_last("exchange_name"), F.asc_nulls_last("stock_symbol"))
    )


def largest_trade_by_shares(ledger: Ledger) -> DataFrame:
    """Return the on-exchange trades with the most shares."""
    return (
        filter_to_max(on_exchange_trades(ledger.trade), "shares")
        .join(ledger.stock_exchange, "stock_ex_id", "left_semi")
        .join(issuer_names(ledger), "stock_id")
        .select("trade_id", "company_name", "shares")
    )


def largest_trade_by_value(
    ledger: Ledger, to_currency_id: int = REPORTING_CURRENCY_ID
) -> DataFrame:
    """Return the highest-value trades at the directly quoted rate, with the value unrounded."""
    converted = join_quoted_rate(
        ledger, ledger.trade, to_currency_id=to_currency_id
    ).select(
        "trade_id",
        "stock_id",
        (F.col("price_total") * F.col("exchange_rate"))
        .cast(CONVERTED)
        .alias("converted_price"),
    )
    return filter_to_max(converted, "converted_price")


def most_traded_stock(ledger: Ledger) -> DataFrame:
    """Return the companies whose stock has the highest volume across trades that have a seller."""
    volumes = _sum_volume_by(
        ledger.trade.filter(F.col("seller_id").isNotNull()), ["stock_id"]
    )
    return (
        filter_to_max(volumes, "shares")
        .join(issuer_names(ledger), "stock_id")
        .select("company_name", "shares")
    )


def top_stock_per_exchange(ledger: Ledger) -> DataFrame:
    """Return the tickers of the highest-volume stocks on each exchange."""
    return (
        filter_to_max(
            _sum_volume_by(ledger.trade, LISTING_KEY), "shares", per=["stock_ex_id"]
        )
        .join(_exchange_names(ledger), "stock_ex_id")
        .join(ledger.stock_listing, LISTING_KEY)
        .select("exchange_name", "stock_symbol", "shares")
        .orderBy("exchange_name", F.asc_nulls_last("stock_symbol"))
    )


def trades_on_exchange(ledger: Ledger, exchange_name: str) -> DataFrame:
    """Return the company and stock of every trade on the named exchange, including duplicates.

    An unknown name returns no rows. A name that matches multiple exchanges raises `ValueError`.
    """
    matches = ledger.stock_exchange.filter(F.col("name") == exchange_name).take(2)
    if len(matches) > 1:
        raise ValueError(f"several exchanges are named {exchange_name!r}")
    return (
        ledger.trade.filter(
            F.col("stock_ex_id").isin([row.stock_ex_id for row in matches])
        )
        .join(issuer_names(ledger), "stock_id")
        .select("company_name", "stock_id")
    )


def trade_largest_holding(ledger: Ledger) -> DataFrame:
    """Join each trade on a known exchange to its stock's largest current registered holding."""
    holdings = registered_holdings(ledger)
    max_holdings = holdings.groupBy("stock_id").agg(
        F.max("shares").alias("max_holding")
    )
    per_stock = materialize(issuer_names(ledger).join(max_holdings, "stock_id", "left"))
    return (
        ledger.trade.join(ledger.stock_exchange, "stock_ex_id", "left_semi")
        .join(per_stock, "stock_id")
        .select("trade_id", "company_name", "max_holding")
        .orderBy("trade_id")
    )


def _sum_volume_by(trades: DataFrame, group_keys: list[str]) -> DataFrame:
    # Downstream joins would push a not-null filter into only one of the two branches that read
    # these volumes. Filtering null keys here keeps the branches identical, so they share one scan.
    for key in group_keys:
        trades = trades.filter(F.col(key).isNotNull())
    return trades.groupBy(*group_keys).agg(F.sum("shares").alias("shares"))


def _exchange_names(ledger: Ledger) -> DataFrame:
    return ledger.stock_exchange.select(
        "stock_ex_id", F.col("name").alias("exchange_name")
    )
