"""Tests that every job expressible in SQL matches its reference query run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shareledger.changes import (
    holders_sql,
    ids_sql,
    listings_sql,
    splits_sql,
    stocks_sql,
)
from shareledger.jobs import changes, maintenance, publishing, reports, streams
from shareledger.maintenance import (
    period_close_sql,
    price_history_sql,
    register_sql,
    repairs_sql,
)
from shareledger.operators.ordered import MIN_SEGMENT_ROWS
from shareledger.plans import (
    accounts_sql,
    audits_sql,
    capital_sql,
    control_sql,
    limits_sql,
    market_sql,
    network_sql,
    ownership_sql,
    performance_sql,
    positions_sql,
    price_index_sql,
    risk_sql,
    trading_sql,
    valuation_sql,
)
from shareledger.streaming import (
    balances_sql,
    boards_sql,
    halts_sql,
    intake_sql,
    reactions_sql,
    sessions_sql,
    stale_quotes_sql,
    surveillance_sql,
    volume_sql,
)
from tests.ledgers import extreme_value_tables
from tests.support import assert_matches_sql, settings, sql_rows, write_ledger

STATEMENTS = {
    reports.current_positions: positions_sql.CURRENT_POSITIONS,
    reports.stock_stats: positions_sql.STOCK_STATS,
    reports.named_views: positions_sql.POSITIONS_WITH_STOCK_STATS,
    streams.stream_positions: positions_sql.CURRENT_POSITIONS,
    reports.authorized_utilization: ownership_sql.AUTHORIZED_UTILIZATION,
    reports.direct_holder_ownership: ownership_sql.DIRECT_HOLDER_OWNERSHIP,
    reports.company_cross_holdings: ownership_sql.COMPANY_CROSS_HOLDINGS,
    reports.share_register_as_of: ownership_sql.SHARE_REGISTER_AS_OF,
    reports.top_holders_per_stock: ownership_sql.TOP_HOLDERS_PER_STOCK,
    reports.ownership_concentration: ownership_sql.OWNERSHIP_CONCENTRATION,
    reports.cross_border_holdings: ownership_sql.CROSS_BORDER_HOLDINGS,
    reports.similar_shareholder_bases: ownership_sql.SIMILAR_SHAREHOLDER_BASES,
    reports.block_trades: trading_sql.BLOCK_TRADES,
    streams.stream_block_trades: trading_sql.BLOCK_TRADE_NOTICES,
    reports.last_trade_per_listing: trading_sql.LAST_TRADE_PER_LISTING,
    reports.last_trade_per_listing_as_written: trading_sql.LAST_TRADE_PER_LISTING_AS_WRITTEN,
    reports.largest_trade_by_shares: trading_sql.LARGEST_TRADE_BY_SHARES,
    reports.largest_trade_by_value: trading_sql.LARGEST_TRADE_BY_VALUE,
    reports.most_traded_stock: trading_sql.MOST_TRADED_STOCK,
    reports.top_stock_per_exchange: trading_sql.TOP_STOCK_PER_EXCHANGE,
    reports.trades_on_exchange: trading_sql.TRADES_ON_EXCHANGE,
    reports.trade_largest_holding: trading_sql.TRADE_LARGEST_HOLDING,
    reports.holder_statements: accounts_sql.HOLDER_STATEMENTS,
    reports.short_position_spells: accounts_sql.SHORT_POSITION_SPELLS,
    reports.stake_threshold_crossings: accounts_sql.STAKE_THRESHOLD_CROSSINGS,
    reports.fifo_tax_lots: accounts_sql.FIFO_TAX_LOTS,
    reports.monthly_outstanding: capital_sql.MONTHLY_OUTSTANDING,
    reports.authorization_breaches: capital_sql.AUTHORIZATION_BREACHES,
    reports.shareholder_base_changes: capital_sql.SHAREHOLDER_BASE_CHANGES,
    reports.daily_price_bars: market_sql.DAILY_PRICE_BARS,
    reports.trades_at_quoted_price: market_sql.TRADES_AT_QUOTED_PRICE,
    reports.exchange_turnover_rollup: market_sql.EXCHANGE_TURNOVER_ROLLUP,
    reports.chained_currency_turnover: market_sql.CHAINED_CURRENCY_TURNOVER,
    reports.cross_listing_spreads: market_sql.CROSS_LISTING_SPREADS,
    reports.daily_net_settlement: market_sql.DAILY_NET_SETTLEMENT,
    reports.portfolio_valuation: valuation_sql.PORTFOLIO_VALUATION,
    reports.market_capitalization: valuation_sql.MARKET_CAPITALIZATION,
    reports.exchange_price_index: price_index_sql.EXCHANGE_PRICE_INDEX,
    reports.portfolio_value_at_risk: risk_sql.PORTFOLIO_VALUE_AT_RISK,
    maintenance.ledger_period_close: period_close_sql.LIVE_TRADES_AFTER_CLOSE,
    maintenance.merge_duplicate_holders: register_sql.MERGED_DUPLICATE_HOLDERS,
    publishing.ledger_scan: audits_sql.COLUMN_PROFILE,
    reports.ledger_reference_audit: audits_sql.LEDGER_REFERENCE_AUDIT,
    reports.holder_register_audit: audits_sql.HOLDER_REGISTER_AUDIT,
    reports.validity_interval_audit: audits_sql.VALIDITY_INTERVAL_AUDIT,
    reports.share_reconciliation: audits_sql.SHARE_RECONCILIATION,
    reports.circular_trades: network_sql.CIRCULAR_TRADES,
    reports.ultimate_parents: control_sql.ULTIMATE_PARENTS,
    reports.cross_holding_groups: control_sql.CROSS_HOLDING_GROUPS,
    reports.circular_ownership: control_sql.CIRCULAR_OWNERSHIP,
    reports.look_through_ownership: control_sql.LOOK_THROUGH_OWNERSHIP,
    reports.key_high_water_marks: ids_sql.KEY_HIGH_WATER_MARKS,
    reports.assign_keys: ids_sql.RENUMBERED_TRADES,
    changes.register_direct_holders: holders_sql.REGISTERED_PEOPLE,
    changes.register_companies: holders_sql.REGISTERED_COMPANIES,
    changes.remove_direct_holders: holders_sql.REMAINING_PEOPLE,
    changes.assign_stock: stocks_sql.ASSIGNED_STOCKS,
    changes.declare_stock: stocks_sql.DECLARED_STOCKS,
    changes.list_stock_at_price: listings_sql.LISTINGS_AT_PRICE,
    changes.list_stock_converted: listings_sql.CONVERTED_LISTINGS,
    changes.list_stock_converted_as_written: listings_sql.CONVERTED_LISTINGS_AS_WRITTEN,
    changes.split_stock: splits_sql.SPLIT_TRADES,
    changes.split_stock_as_written: splits_sql.SPLIT_TRADES_AS_WRITTEN,
    changes.reverse_split: splits_sql.REVERSE_SPLIT_TRADES,
    changes.reverse_split_as_written: splits_sql.REVERSE_SPLIT_TRADES_AS_WRITTEN,
    changes.ledger_roundtrip: splits_sql.STOCK_STATS_AFTER_SPLITS,
    maintenance.double_booked_trades: repairs_sql.DOUBLE_BOOKED_TRADES,
    maintenance.split_counterparty_repair: repairs_sql.REPAIRED_SPLIT_TRADES,
    maintenance.price_history_merge: price_history_sql.MERGED_PRICE_HISTORY,
    streams.stream_authorized_headroom: balances_sql.AUTHORIZED_HEADROOM,
    streams.stream_latest_prices: boards_sql.LATEST_PRICES,
    streams.stream_daily_volume_leaders: boards_sql.DAILY_VOLUME_LEADERS,
    streams.stream_round_trips: surveillance_sql.ROUND_TRIPS,
    streams.stream_trading_sessions: sessions_sql.TRADING_SESSIONS,
    streams.stream_trade_ingest: intake_sql.TRADE_STATUSES,
    streams.stream_volume_alerts: volume_sql.VOLUME_ALERTS,
    streams.stream_block_price_reactions: reactions_sql.BLOCK_PRICE_REACTIONS,
    streams.stream_trading_halts: halts_sql.TRADING_HALTS,
    streams.stream_stale_quotes: stale_quotes_sql.STALE_QUOTES,
    reports.monthly_portfolio_performance: performance_sql.MONTHLY_PORTFOLIO_PERFORMANCE,
    reports.short_spells_by_authorization: limits_sql.SHORT_SPELLS_BY_AUTHORIZATION,
    reports.peak_holder_volume: limits_sql.PEAK_HOLDER_VOLUME,
}


@pytest.fixture(scope="module", params=["sf0.001", "awkward"])
def comparisons(request, spark, data_dir, awkward_dir):
    """Run the selected jobs' comparisons on one ledger concurrently, since each mostly waits."""
    ledger_dir = (
        awkward_dir if request.param == "awkward" else str(data_dir / request.param)
    )
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def compare(job):
        assert_matches_sql(
            job(spark, ledger_dir), STATEMENTS[job], ledger_dir, may_be_empty=True
        )

    # Lower the threshold on the edge-case ledger so that even small groups are segmented.
    conf_overrides = {MIN_SEGMENT_ROWS: 10} if request.param == "awkward" else {}
    with settings(spark, conf_overrides), ThreadPoolExecutor(6) as pool:
        jobs = [
            case["job"]
            for case in selected_cases
            if case.get("comparisons") == request.param
        ]
        yield {job: pool.submit(compare, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_reference_sql_returns_rows_on_at_least_one_ledger(data_dir, awkward_dir, job):
    assert any(
        sql_rows(STATEMENTS[job], path) for path in (awkward_dir, data_dir / "sf0.001")
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.direct_holder_ownership,
        reports.largest_trade_by_value,
        reports.portfolio_valuation,
        reports.exchange_turnover_rollup,
        reports.cross_listing_spreads,
        reports.fifo_tax_lots,
        maintenance.price_history_merge,
        changes.split_stock_as_written,
    ],
)
def test_arithmetic_is_exact_at_column_type_limits(spark, tmp_path, job):
    ledger_dir = write_ledger(tmp_path, **extreme_value_tables(seed=4))
    assert_matches_sql(job(spark, ledger_dir), STATEMENTS[job], ledger_dir)
