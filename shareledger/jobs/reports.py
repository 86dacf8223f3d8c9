"""Read-only report jobs. See the underlying functions for details of each job's output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shareledger.changes import ids
from shareledger.jobs.defaults import HOME_EXCHANGE, RECORD_DATE
from shareledger.plans import (
    accounts,
    audits,
    capital,
    control,
    limits,
    market,
    namesakes,
    network,
    ownership,
    performance,
    positions,
    price_index,
    risk,
    sketches,
    split_history,
    trading,
    valuation,
)
from shareledger.plans.selections import BLOCK_TRADE_SHARES
from shareledger.sources.ledger import Ledger
from shareledger.sources.schemas import REPORTING_CURRENCY_ID


def current_positions(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return each registered holder's position in each stock."""
    return positions.current_positions(Ledger.load(spark, ledger_dir))


def stock_stats(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return each stock's currently authorized and outstanding shares."""
    return positions.stock_stats(Ledger.load(spark, ledger_dir))


def named_views(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Register current positions and stock statistics as views and join them in SQL."""
    return positions.positions_with_stock_stats(Ledger.load(spark, ledger_dir))


def authorized_utilization(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Compute the proportion of each stock's authorized shares that are outstanding."""
    return ownership.authorized_utilization(Ledger.load(spark, ledger_dir))


def direct_holder_ownership(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return each direct holder's stake in each company."""
    return ownership.direct_holder_ownership(Ledger.load(spark, ledger_dir))


def company_cross_holdings(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return each company's stakes in other companies."""
    return ownership.company_cross_holdings(Ledger.load(spark, ledger_dir))


def share_register_as_of(
    spark: SparkSession, ledger_dir: str, *, record_date: date = RECORD_DATE
) -> DataFrame:
    """Return each stock's holders as of the start of the record date."""
    return ownership.share_register_as_of(Ledger.load(spark, ledger_dir), record_date)


def top_holders_per_stock(
    spark: SparkSession, ledger_dir: str, *, ranks: int = 10
) -> DataFrame:
    """Return each stock's largest shareholders with their names."""
    return ownership.top_holders_per_stock(Ledger.load(spark, ledger_dir), ranks)


def ownership_concentration(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Measure ownership concentration for each stock."""
    return ownership.ownership_concentration(Ledger.load(spark, ledger_dir))


def cross_border_holdings(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Aggregate intercompany holdings by holder country and issuer country."""
    return ownership.cross_border_holdings(Ledger.load(spark, ledger_dir))


def similar_shareholder_bases(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Find pairs of stocks with high shareholder overlap."""
    return ownership.similar_shareholder_bases(Ledger.load(spark, ledger_dir))


def block_trades(
    spark: SparkSession, ledger_dir: str, *, above: int = BLOCK_TRADE_SHARES
) -> DataFrame:
    """Return block trades enriched with ticker, company, exchange and currency."""
    return trading.block_trades(Ledger.load(spark, ledger_dir), above)


def last_trade_per_listing(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return the latest trade time for each ticker's stock."""
    return trading.last_trade_per_listing(Ledger.load(spark, ledger_dir))


def last_trade_per_listing_as_written(
    spark: SparkSession, ledger_dir: str
) -> DataFrame:
    """Reproduce the legacy last-trade report, which prints the month in place of the minutes."""
    return trading.last_trade_per_listing(
        Ledger.load(spark, ledger_dir), as_written=True
    )


def largest_trade_by_shares(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return the on-exchange trades with the highest share count."""
    return trading.largest_trade_by_shares(Ledger.load(spark, ledger_dir))


def largest_trade_by_value(
    spark: SparkSession, ledger_dir: str, *, to_currency_id: int = REPORTING_CURRENCY_ID
) -> DataFrame:
    """Return the trades with the highest value in the target currency."""
    return trading.largest_trade_by_value(
        Ledger.load(spark, ledger_dir), to_currency_id
    )


def most_traded_stock(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return the companies whose stock has the highest trading volume."""
    return trading.most_traded_stock(Ledger.load(spark, ledger_dir))


def top_stock_per_exchange(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return the stocks with the highest trading volume on each exchange."""
    return trading.top_stock_per_exchange(Ledger.load(spark, ledger_dir))


def trades_on_exchange(
    spark: SparkSession, ledger_dir: str, *, exchange_name: str = HOME_EXCHANGE
) -> DataFrame:
    """Return the company and stock for each trade on the given exchange."""
    return trading.trades_on_exchange(Ledger.load(spark, ledger_dir), exchange_name)


def trade_largest_holding(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Join each on-exchange trade to the largest holding of its stock."""
    return trading.trade_largest_holding(Ledger.load(spark, ledger_dir))


def key_high_water_marks(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return the high-water mark and next available value for holder, stock and trade IDs."""
    return ids.key_high_water_marks(Ledger.load(spark, ledger_dir))


def assign_keys(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Generate consecutive IDs for all trades in chronological order."""
    return ids.renumber_trades(Ledger.load(spark, ledger_dir))


def holder_statements(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return each account's transactions with a running balance."""
    return accounts.holder_statements(Ledger.load(spark, ledger_dir))


def short_position_spells(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Find the intervals during which holders had short positions."""
    return accounts.short_position_spells(Ledger.load(spark, ledger_dir))


def stake_threshold_crossings(
    spark: SparkSession, ledger_dir: str, *, percent: int = 5
) -> DataFrame:
    """Find the trades at which a stake crossed the disclosure threshold."""
    return accounts.stake_threshold_crossings(Ledger.load(spark, ledger_dir), percent)


def fifo_tax_lots(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Match sales to purchases in FIFO order and compute cost basis and proceeds."""
    return accounts.fifo_tax_lots(Ledger.load(spark, ledger_dir))


def monthly_outstanding(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Compute a monthly roll-forward of each stock's outstanding shares."""
    return capital.monthly_outstanding(Ledger.load(spark, ledger_dir))


def authorization_breaches(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Find share issuances that left more shares outstanding than authorized."""
    return capital.authorization_breaches(Ledger.load(spark, ledger_dir))


def shareholder_base_changes(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Summarize each stock's month-end shareholder base, including new and exited holders."""
    return capital.shareholder_base_changes(Ledger.load(spark, ledger_dir))


def past_splits(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Infer splits, reverse splits and their factors from the trade history."""
    return split_history.past_splits(Ledger.load(spark, ledger_dir))


def split_adjusted_prices(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Adjust quoted prices to the current share basis to remove discontinuities at splits."""
    return split_history.split_adjusted_prices(Ledger.load(spark, ledger_dir))


def portfolio_valuation(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Value each shareholder's portfolio at current prices."""
    return valuation.portfolio_valuation(Ledger.load(spark, ledger_dir))


def market_capitalization(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Rank companies by market capitalization."""
    return valuation.market_capitalization(Ledger.load(spark, ledger_dir))


def daily_price_bars(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Compute daily open, high, low, close and volume (OHLCV) per stock and exchange."""
    return market.daily_price_bars(Ledger.load(spark, ledger_dir))


def trades_at_quoted_price(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Compare each on-exchange trade with the quoted price as of the trade time."""
    return market.trades_at_quoted_price(Ledger.load(spark, ledger_dir))


def exchange_turnover_rollup(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Aggregate trade count, share volume and turnover by exchange and month, with subtotals."""
    return market.exchange_turnover_rollup(Ledger.load(spark, ledger_dir))


def chained_currency_turnover(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Compute turnover per stock and exchange, converting through cross rates where needed."""
    return market.chained_currency_turnover(Ledger.load(spark, ledger_dir))


def cross_listing_spreads(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Compute daily price spreads between exchanges for cross-listed stocks."""
    return market.cross_listing_spreads(Ledger.load(spark, ledger_dir))


def daily_net_settlement(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Compute each holder's net cash settlement per day and currency."""
    return market.daily_net_settlement(Ledger.load(spark, ledger_dir))


def ultimate_parents(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Resolve each company's ultimate parent through majority holdings."""
    return control.ultimate_parents(Ledger.load(spark, ledger_dir))


def joint_company_control(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Identify who controls each company, directly or through controlled companies."""
    return control.joint_company_control(Ledger.load(spark, ledger_dir))


def look_through_ownership(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Find individuals who own at least a quarter of a company, directly or indirectly."""
    return control.look_through_ownership(Ledger.load(spark, ledger_dir))


def cross_holding_groups(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Find groups of companies connected by stakes of at least 20 percent."""
    return control.cross_holding_groups(Ledger.load(spark, ledger_dir))


def circular_ownership(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Detect cycles in the company ownership graph."""
    return control.circular_ownership(Ledger.load(spark, ledger_dir))


def trader_centrality(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Compute each holder's centrality in the seller-to-buyer graph."""
    return network.trader_centrality(Ledger.load(spark, ledger_dir))


def circular_trades(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Detect lots traded in a cycle of three holders within a day."""
    return network.circular_trades(Ledger.load(spark, ledger_dir))


def ledger_reference_audit(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Find orphaned foreign keys across all ledger tables."""
    return audits.ledger_reference_audit(Ledger.load(spark, ledger_dir))


def holder_register_audit(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Find holders with inconsistent shareholder, direct holder and company records."""
    return audits.holder_register_audit(Ledger.load(spark, ledger_dir))


def validity_interval_audit(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Find authorization and price histories with inconsistent validity intervals."""
    return audits.validity_interval_audit(Ledger.load(spark, ledger_dir))


def share_reconciliation(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Reconcile each stock's outstanding shares with the sum of its holders' positions."""
    return audits.share_reconciliation(Ledger.load(spark, ledger_dir))


def duplicate_direct_holders(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Find likely duplicate direct holder registrations."""
    return namesakes.duplicate_direct_holders(Ledger.load(spark, ledger_dir))


def trade_audit_sample(
    spark: SparkSession, ledger_dir: str, *, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of trades, stratified by exchange and month."""
    return audits.trade_audit_sample(Ledger.load(spark, ledger_dir), per_stratum, seed)


def approx_trade_size_quantiles(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Estimate trade size quantiles per stock."""
    return sketches.approx_trade_size_quantiles(Ledger.load(spark, ledger_dir))


def approx_frequent_buyers(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Estimate each exchange's frequent buyers (heavy hitters) by their share of trades."""
    return sketches.approx_frequent_buyers(Ledger.load(spark, ledger_dir))


def exchange_price_index(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Compute each exchange's daily price index, weighted by market capitalization."""
    return price_index.exchange_price_index(Ledger.load(spark, ledger_dir))


def portfolio_value_at_risk(
    spark: SparkSession, ledger_dir: str, *, tail_percent: int = 1
) -> DataFrame:
    """Compute historical value at risk (VaR) for each holder's current portfolio."""
    return risk.portfolio_value_at_risk(Ledger.load(spark, ledger_dir), tail_percent)


def monthly_portfolio_performance(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Compute each holder's monthly mark-to-market profit or loss and average exposure."""
    return performance.monthly_portfolio_performance(Ledger.load(spark, ledger_dir))


def short_spells_by_authorization(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Compare each short position with the shares authorized while it was open."""
    return limits.short_spells_by_authorization(Ledger.load(spark, ledger_dir))


def peak_holder_volume(
    spark: SparkSession, ledger_dir: str, *, hours: int = 24
) -> DataFrame:
    """Compute each holder's peak share volume over a sliding window of `hours` hours."""
    return limits.peak_holder_volume(Ledger.load(spark, ledger_dir), hours)


def approx_shared_traders(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Estimate the number of traders common to each pair of exchanges."""
    return sketches.approx_shared_traders(Ledger.load(spark, ledger_dir))
