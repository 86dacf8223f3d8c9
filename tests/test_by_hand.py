"""Boundary cases for reports and streams, using small synthetic ledgers and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from shareledger.plans import (
    accounts,
    audits,
    capital,
    control,
    market,
    network,
    ownership,
    valuation,
)
from shareledger.plans.performance import monthly_portfolio_performance
from shareledger.plans.price_index import exchange_price_index
from shareledger.plans.risk import portfolio_value_at_risk
from shareledger.sources.schemas import SCHEMAS
from shareledger.streaming.balances import AuthorizedHeadroom
from shareledger.streaming.boards import LatestPrices
from shareledger.streaming.surveillance import RoundTrips
from tests.ledgers import WORKED_EXAMPLE
from tests.support import (
    assert_same_rows,
    make_df,
    make_ledger,
    collect_rows,
    write_files,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def at(time: str) -> datetime:
    return datetime.fromisoformat(f"2024-{time}")


def make_trade(
    seller, buyer, shares, time="01-02", *, stock=11, exchange=None, total=None
) -> tuple:
    """Build a trade row without a trade ID."""
    return stock, at(time), shares, exchange, total, buyer, seller


def with_trade_ids(*trades: tuple, first: int = 1) -> list[tuple]:
    return [(trade_id, *fields) for trade_id, fields in enumerate(trades, first)]


@pytest.fixture
def ledger(spark):
    """Return a worked-example ledger factory that takes trades (IDs from 1) and table overrides.

    Companies 1, 2 and 3 issue stocks 11, 12 and 13; holders 5, 6 and 7 are individuals. Exchanges
    1 and 4 use the reporting currency; exchange 2 converts at 1.25 and exchange 3 at 0.0085.
    """
    return lambda *trades, **tables: make_ledger(
        spark, **WORKED_EXAMPLE | {"trade": with_trade_ids(*trades)} | tables
    )


def assert_result_rows(result_df, *expected: tuple) -> None:
    assert_same_rows(collect_rows(result_df), expected)


def test_statements_order_late_booked_trades_by_transaction_time(ledger):
    source = ledger(
        make_trade(5, None, 30, "01-05"),
        make_trade(5, 5, 9, "01-05"),
        make_trade(None, 5, 20, "01-03"),
    )
    statements_df = accounts.holder_statements(source).select(
        "trade_id", "share_change", "balance"
    )
    assert_result_rows(statements_df, (3, 20, 20), (1, -30, -10), (2, 0, -10))


def test_short_position_closes_at_zero_balance(ledger):
    trades = [
        make_trade(5, 1, 10),
        make_trade(5, 1, 5, "01-03"),
        make_trade(1, 5, 15, "01-04"),
        make_trade(5, 1, 1, "01-04"),
    ]
    assert_result_rows(
        accounts.short_position_spells(ledger(*trades, make_trade(1, 6, 99))),
        (5, 11, 1, at("01-02"), at("01-04"), -15),
        (5, 11, 4, at("01-04"), None, -1),
    )


def test_five_percent_threshold_is_inclusive_and_dilution_is_reported_on_next_trade(
    ledger,
):
    trades = [
        make_trade(1, None, 95),
        make_trade(1, 5, D("4.9999")),
        make_trade(1, 5, D("0.0001")),
    ]
    crossings_df = accounts.stake_threshold_crossings(
        ledger(*trades, make_trade(1, None, 1), make_trade(5, 5, 1))
    )
    assert_result_rows(
        crossings_df.select("trade_id", "direction", "balance", "outstanding"),
        (3, "up", 5, 100),
        (5, "down", 5, 101),
    )


def test_fifo_matches_short_sale_with_covering_purchase(ledger):
    source = ledger(
        make_trade(1, 5, 10, "01-02", exchange=1, total=100),
        make_trade(5, None, 16, "01-03", exchange=2, total=320),
        make_trade(1, 5, 8, "01-04"),
    )
    assert_result_rows(
        accounts.fifo_tax_lots(source),
        (2, 1, 5, 11, 10, 100.0, 250.0),
        (2, 3, 5, 11, 6, None, 150.0),
    )


CHANGED_IN_FEBRUARY = [
    (11, "2023-01-01", "2024-02-01", 100),
    (11, "2024-02-01", "2024-03-31", 90),
]


def test_authorization_ending_on_month_boundary_covers_previous_month(ledger):
    trades = [
        make_trade(1, 5, 50, "01-31 23:59:59.999999"),
        make_trade(1, 1, 7, "03-01"),
        make_trade(5, 1, 20, "03-01"),
    ]
    assert_result_rows(
        capital.monthly_outstanding(
            ledger(*trades, shares_authorized=CHANGED_IN_FEBRUARY)
        ),
        (11, JANUARY, 50, 0, 50, 100),
        (11, FEBRUARY, 0, 0, 50, 90),
        (11, MARCH, 7, 27, 30, None),
    )


def test_issuing_exactly_the_authorized_amount_is_not_a_breach(ledger):
    trades = [
        make_trade(1, 5, 100),
        make_trade(5, 1, 10, "01-09"),
        make_trade(1, 5, 1, "02-01"),
        make_trade(1, None, 1, "03-31"),
    ]
    assert_result_rows(
        capital.authorization_breaches(
            ledger(*trades, shares_authorized=CHANGED_IN_FEBRUARY)
        ),
        (3, 11, at("02-01"), 91, 90),
        (4, 11, at("03-31"), 92, None),
    )


def test_shareholder_base_ignores_positions_opened_and_closed_in_same_month(ledger):
    trades = [
        make_trade(1, 5, 10),
        make_trade(5, 6, 10, "03-01"),
        make_trade(6, 98, 4, "03-02"),
        make_trade(6, 99, 7, "03-03"),
    ]
    assert_result_rows(
        capital.shareholder_base_changes(ledger(*trades)),
        (11, JANUARY, 1, 1, 0),
        (11, FEBRUARY, 1, 0, 0),
        (11, MARCH, 2, 2, 1),
    )


def test_price_bars_break_timestamp_ties_by_trade_id(ledger):
    trades = [
        (1, "01-02 10:00", 9),
        (2, "01-02 10:00", 8),
        (1, "01-02", 7),
        (1, "01-02 11:00", 0),
    ]
    source = ledger(
        *[
            make_trade(5, 6, n, time, exchange=1, total=total)
            for n, time, total in trades
        ]
    )
    assert_result_rows(
        market.daily_price_bars(source),
        (11, 1, date(2024, 1, 2), 7.0, 9.0, 4.0, 4.0, 3, 4, 6.0),
    )


def test_falls_back_to_older_quote_when_newer_quote_expires(ledger):
    quotes = [(11, 1, 10, at("01-02")), (11, 1, None, at("01-04"))]
    quotes += [(11, 1, price, at("01-03"), at("01-04")) for price in (20, 40)]
    trades = [
        make_trade(5, 6, 2, f"01-0{day}", exchange=1, total=40) for day in (1, 3, 4)
    ]
    assert_result_rows(
        market.trades_at_quoted_price(ledger(*trades, stock_price=quotes)),
        (1, None, None, None),
        (2, 40, at("01-03"), 0.5),
        (3, 10, at("01-02"), 2.0),
    )


def test_turnover_is_rounded_once_per_row(ledger):
    trades = [
        make_trade(5, 6, 1, time, exchange=2, total=D("0.02"))
        for time in ("01-31", "02-01")
    ]
    assert_result_rows(
        market.exchange_turnover_rollup(
            ledger(*trades, make_trade(5, 6, -3, exchange=1))
        ),
        (1, JANUARY, 1, -3, 1, None),
        (1, None, 1, -3, 1, None),
        (2, JANUARY, 1, 1, 0, D("0.03")),
        (2, FEBRUARY, 1, 1, 0, D("0.03")),
        (2, None, 2, 2, 0, D("0.05")),
        (None, None, 3, -1, 1, D("0.05")),
    )


def test_shortest_conversion_path_breaks_ties_by_lowest_currency_id(ledger):
    rates = [(3, 5, 7), (3, 4, 2), (4, 1, 3), (5, 1, 1), (1, 2, 9), (1, 1, 5)]
    trades = [
        make_trade(5, 6, 1, exchange=exchange, total=10) for exchange in (1, 2, 3)
    ]
    assert_result_rows(
        market.chained_currency_turnover(ledger(*trades, currency_conversion=rates)),
        (11, 1, 10, 0, 1.0, 10.0),
        (11, 2, 10, None, None, None),
        (11, 3, 10, 2, 6.0, 60.0),
    )


def test_spreads_break_rounded_price_ties_by_lowest_exchange_id(ledger):
    trades = [(1, 2, D("20.01")), (2, 1, D("8.01")), (4, 1, 99)]
    source = ledger(
        *[
            make_trade(5, 6, n, exchange=exchange, total=total)
            for exchange, n, total in trades
        ]
    )
    assert_result_rows(
        market.cross_listing_spreads(source),
        (11, date(2024, 1, 2), 2, 1, D("10.01"), 1, D("10.01"), 0),
    )


def test_settlement_nets_across_same_currency_exchanges_and_keeps_zero_rows(ledger):
    trades = [(5, 6, 1), (6, 5, 4), (5, 5, 1), (5, None, 1), (5, 6, 9)]
    source = ledger(
        *[
            make_trade(seller, buyer, 1, exchange=exchange, total=30)
            for seller, buyer, exchange in trades
        ]
    )
    assert_result_rows(
        market.daily_net_settlement(source),
        *[(n, date(2024, 1, 2), 1, 2, 30, 30, 0) for n in (5, 6)],
    )


# Stock 11 is worth 0.0125: its two latest open prices tie on time, so the lower exchange ID is used.
OPEN_PRICES = [
    (11, 1, 50, at("01-01")),
    (11, 2, D("0.01"), at("01-02")),
    (11, 4, 70, at("01-02")),
    (11, 1, 80, at("01-03"), at("01-04")),
    (13, 1, D("0.03"), at("01-01")),
]


def test_portfolio_valuation_rounds_half_cent_away_from_zero(ledger):
    trades = [
        make_trade(6, 5, 2),
        make_trade(2, 5, 1, stock=12),
        make_trade(2, 7, 1, stock=12),
        make_trade(1, 99, 1),
    ]
    assert_result_rows(
        valuation.portfolio_valuation(ledger(*trades, stock_price=OPEN_PRICES)),
        (5, 2, 1, D("0.03")),
        (6, 1, 0, D("-0.03")),
        (7, 1, 1, None),
    )


def test_market_caps_equal_after_rounding_share_a_rank(ledger):
    source = ledger(
        make_trade(1, 5, 2),
        make_trade(3, 5, 1, stock=13),
        make_trade(5, 2, 1, stock=12),
        stock_price=OPEN_PRICES,
    )
    assert_result_rows(
        valuation.market_capitalization(source),
        (11, "Acme", 2, D("0.0125"), D("0.03"), 1),
        (12, "Birch", None, None, None, None),
        (13, "Cedar", 1, D("0.03"), D("0.03"), 1),
    )


def test_top_holders_include_ties_at_rank_ten(ledger):
    holdings = {
        2: 99,
        5: 98,
        **{holder: 100 - holder for holder in range(10, 17)},
        20: 2,
        21: 2,
        22: 1,
    }
    register = [
        (holder, "Company" if holder == 2 else "Direct_Holder") for holder in holdings
    ]
    source = ledger(
        *[make_trade(1, *holding) for holding in holdings.items()],
        make_trade(1, 77, 500),
        shareholder=register,
    )
    assert_result_rows(
        ownership.top_holders_per_stock(source).select(
            "shareholder_id", "holder_rank", "holder_name"
        ),
        *[(2, 1, "Birch"), (5, 2, "Ana Ito"), (20, 10, None), (21, 10, None)],
        *[(holder, holder - 7, None) for holder in range(10, 17)],
    )


def test_exactly_half_is_not_a_majority(ledger):
    source = ledger(make_trade(1, 5, 50), make_trade(1, 6, 25), make_trade(7, 99, 25))
    assert_result_rows(
        ownership.ownership_concentration(source), (11, 3, 100, 0.5, 0.375, 2)
    )


def test_unmatched_and_null_domiciles_are_grouped_under_null_country(ledger):
    companies = [*WORKED_EXAMPLE["company"], (8, "Elm", 77), (9, "Fir")]
    trades = [make_trade(1, holder, 10) for holder in (2, 4, 5, 8, 9)] + [
        make_trade(3, 1, 99)
    ]
    assert_result_rows(
        ownership.cross_border_holdings(ledger(*trades, company=companies)),
        ("France", "Japan", 1, 1, 1, 10),
        ("Japan", "Japan", 1, 1, 1, 10),
        (None, "Japan", 2, 2, 1, 20),
    )


def test_reference_audit_counts_orphaned_keys_per_column_and_ignores_nulls(ledger):
    source = ledger(
        make_trade(99, 99, 1),
        make_trade(None, 99, 1, stock=1),
        stock_price=[(11, 9, 1, at("01-01"))] * 2,
    )
    assert_result_rows(
        audits.ledger_reference_audit(source),
        ("stock_price", "stock_ex_id", 9, 2),
        ("trade", "buyer_id", 99, 2),
        ("trade", "seller_id", 99, 1),
        ("trade", "stock_id", 1, 1),
    )


def test_register_audit_reports_first_violation_per_holder(ledger):
    register = [
        (1, "Company"),
        (2, "Direct_Holder"),
        (3, "Company"),
        (5, "Direct_Holder"),
    ]
    source = ledger(
        make_trade(5, 2, 1),
        make_trade(5, 5, 1, stock=12),
        shareholder=register,
        direct_holder=[(3,), (4,)],
    )
    assert_result_rows(
        audits.holder_register_audit(source),
        (2, "Direct_Holder", "wrong_type", 1),
        (3, "Company", "person_and_company", 0),
        (4, None, "unregistered", 0),
        (5, "Direct_Holder", "no_details", 1),
    )


def test_adjacent_intervals_have_no_gap_or_overlap(ledger):
    intervals = [
        ("01-01", "01-02"),
        ("01-01", "01-02"),
        ("01-02", "01-04"),
        ("01-03", "01-02"),
    ]
    prices = [(11, 1, 5, at(start), at(end)) for start, end in intervals] + [
        (11, 1, 5, at("01-05"))
    ]
    assert_result_rows(
        audits.validity_interval_audit(ledger(stock_price=prices)),
        ("stock_price", 11, 1, 4, 1, 1, 1, 1),
    )


def test_reconciliation_treats_offsetting_differences_as_balanced(ledger):
    assert_result_rows(
        audits.share_reconciliation(
            ledger(
                make_trade(1, 5, 10),
                make_trade(None, 99, 3),
                make_trade(2, None, 4, stock=12),
            )
        ),
        (11, 10, 10, 3, -3, True),
        (12, 4, 0, 0, 4, False),
        (13, 0, 0, 0, 0, True),
    )


def test_trade_cycle_may_span_exactly_one_day_but_excludes_simultaneous_legs(ledger):
    legs = [(5, 6, "01-02"), (6, 7, "01-02"), (6, 7, "01-02 01:00"), (7, 5, "01-03")]
    legs += [(7, 5, "01-03 00:00:00.000001")]
    source = ledger(
        *[
            make_trade(seller, buyer, 10, time, exchange=1)
            for seller, buyer, time in legs
        ]
    )
    assert_result_rows(network.circular_trades(source), (1, 3, 4, 11, 10, 5))


def test_indirect_stake_of_exactly_five_percent_counts_toward_ownership_threshold(
    ledger,
):
    acme_holdings = {5: 21, 2: 5, 6: 21, 3: D("4.9999"), 99: D("48.0001")}
    trades = [make_trade(1, *holding) for holding in acme_holdings.items()]
    source = ledger(
        *trades, make_trade(2, 5, 1, stock=12), make_trade(3, 6, 1, stock=13)
    )
    assert_result_rows(
        control.look_through_ownership(source),
        (5, 1, 0.21, 0.26),
        (5, 2, 1.0, 1.0),
        (6, 3, 1.0, 1.0),
    )


def test_look_through_stake_accumulates_through_ownership_cycle(ledger):
    source = ledger(
        make_trade(1, 5, 10), make_trade(1, 2, 90), make_trade(2, 1, 1, stock=12)
    )
    total = 0.1 * (1 + 0.9 + 0.9**2 + 0.9**3 + 0.9**4)
    assert_result_rows(
        control.look_through_ownership(source), (5, 1, 0.1, total), (5, 2, 0.0, total)
    )


def test_price_index_is_weighted_by_previous_day_shares(ledger):
    closes = [
        (11, 10, "01-01"),
        (12, 5, "01-01"),
        (11, 11, "01-02"),
        (11, 12, "01-02"),
        (12, 9, "01-02"),
    ]
    closes += [(12, 18, "01-04"), (11, 0, "01-05")]
    prices = [(stock, 1, price, at(day)) for stock, price, day in closes]
    source = ledger(
        make_trade(1, 5, 3, "01-01"),
        make_trade(2, 5, 4, "01-02", stock=12),
        stock_price=prices,
    )
    expected = [
        (0, 1.0, 100.0),
        (1, 1.2, 120.0),
        (2, 1.0, 120.0),
        (2, 1.5, 180.0),
        (2, 1.0, 180.0),
    ]
    assert_result_rows(
        exchange_price_index(source),
        *[(1, date(2024, 1, day), *row) for day, row in enumerate(expected, 1)],
    )


def test_value_at_risk_tail_has_two_of_101_scenarios(ledger):
    # Saturday's price takes effect on Monday, and 20 May is the 101st weekday of the year.
    closes = [(100, "01-01"), (1, "01-06"), (50, "01-07"), (40, "03-01"), (50, "05-20")]
    source = ledger(
        make_trade(6, 5, 2),
        stock_price=[(11, 1, price, at(day)) for price, day in closes],
    )
    assert_result_rows(
        portfolio_value_at_risk(source), (5, 100.0, 20.0, 35.0), (6, 100.0, 0.0, 12.5)
    )


def test_holding_is_marked_to_market_while_short_and_in_inactive_month(ledger):
    # April has 30 days: 10 shares at 2 for ten days, 10 at 5 for five, and 20 short at 5 for ten.
    prices = [
        (11, 1, 2, at("02-10")),
        (11, 2, 4, at("04-16")),
        (11, 3, 9000, at("04-16")),
    ]
    prices += [(11, 1, None, at("04-20")), (11, 1, 3, at("06-01"))]
    trades = [
        (1, 11, at("04-06"), 10, 2, 16, 5, 1),
        (2, 11, at("04-21"), 30, None, 99, 99, 5),
        (3, 11, at("06-30"), 7, 1, 7, 5, 5),
    ]
    source = ledger(stock_price=prices)
    assert_result_rows(
        monthly_portfolio_performance(
            source.with_tables(trade=make_df(source.spark, "trade", trades))
        ),
        (5, date(2024, 4, 1), -100, (200 + 250 + 1000) / 30, 20, 1, -120),
        (5, date(2024, 5, 1), -100, 100.0, 0, 0, 0),
        (5, date(2024, 6, 1), -60, 60.0, 0, 0, 40),
    )


def run_batches(job, input_dir, *batches):
    (table,) = job.source_tables
    write_files(input_dir, table, *batches)
    reader = job.spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
    return job.catch_up(reader.parquet(str(input_dir)))


def test_detects_out_of_order_round_trip_of_exactly_one_hour_across_midnight(
    example, tmp_path
):
    return_legs = [
        make_trade(6, 5, 10, time, exchange=1)
        for time in ("01-03 00:30", "01-03 00:30:01", "01-02 23:30")
    ]
    outbound_legs = with_trade_ids(
        make_trade(5, 6, 10, "01-02 23:30", exchange=2), first=9
    )
    job = RoundTrips(example, str(tmp_path / "out"))
    assert_result_rows(
        run_batches(job, tmp_path / "in", with_trade_ids(*return_legs), outbound_legs),
        (9, 1, 11, 10, 5, 6),
    )


def test_late_arriving_price_does_not_overwrite_newer_price(example, tmp_path):
    first_batch = [(11, 1, 30, at("01-05"), at("01-06")), (12, 1, 7, at("01-05"))]
    late_batch = [
        (11, 1, 20, at("01-05")),
        (12, 1, 99, at("01-04")),
        (12, 1, None, at("01-09")),
    ]
    latest_prices_df = run_batches(
        LatestPrices(example, str(tmp_path / "out")),
        tmp_path / "in",
        first_batch,
        late_batch,
    )
    assert_result_rows(
        latest_prices_df, (11, 1, 20, at("01-05"), None), (12, 1, 7, at("01-05"), None)
    )


def test_headroom_counts_self_trade_twice_and_may_be_negative(example, tmp_path):
    first_batch = with_trade_ids(
        make_trade(3, 5, 5000, stock=13),
        make_trade(1, 1, 7),
        make_trade(5, 6, 9, stock=12),
    )
    second_batch = with_trade_ids(
        make_trade(3, 5, 3, stock=13), make_trade(5, 3, 2, stock=13), first=4
    )
    job = AuthorizedHeadroom(example, str(tmp_path / "out"))
    assert_result_rows(
        run_batches(job, tmp_path / "in", first_batch, second_batch),
        (11, 7, 7, 200_000, 200_000),
        (13, 5003, 2, 5000, -1),
    )
