"""Test the core reports and changes against hand-calculated results."""

from datetime import datetime
from decimal import Decimal as D

import pytest

from shareledger.changes import holders, ids, listings, stocks
from shareledger.plans import ownership, positions, trading
from tests.ledgers import WORKED_EXAMPLE
from tests.support import make_df, collect_rows, collect_sorted

AS_OF = datetime(2024, 6, 1, 12, 34, 56)
MIDNIGHT = datetime(2024, 6, 1)
STOCK_REQUEST_SCHEMA = "request_id long, company_name string, authorized int, price int, currency_name string"
SPLIT_REQUEST_SCHEMA = "request_id long, stock_id long, factor double"


def with_extra_rows(ledger, **rows):
    tables = {
        name: make_df(ledger.spark, name, WORKED_EXAMPLE[name] + rows[name])
        for name in rows
    }
    return ledger.with_tables(**tables)


def test_positions_keep_shorts_drop_zeros_and_set_issuer_shares_to_null(example):
    assert collect_rows(
        positions.current_positions(example), "shareholder_id", "stock_id", "shares"
    ) == [
        (1, 11, None),
        (2, 11, 60_000),
        (2, 12, None),
        (5, 11, 50_000),
        (5, 12, 50_000),
        (6, 12, 10_050),
        (7, 12, -100),
    ]


def test_outstanding_is_null_until_the_issuer_sells(example):
    buy_only_ledger = with_extra_rows(
        example, trade=[(8, 13, "2020-06-01", 10, None, None, 3, 5)]
    )
    expected = [(11, 200_000, 110_000), (12, 1_000_000, 60_050), (13, 5000, None)]
    assert collect_rows(positions.stock_stats(buy_only_ledger)) == expected


def test_second_open_authorization_doubles_outstanding_or_adds_a_row(example):
    authorizations = [(11, "2021-01-01", None, 200_000), (12, "2021-01-01", None, None)]
    assert collect_sorted(
        positions.stock_stats(
            with_extra_rows(example, shares_authorized=authorizations)
        )
    )[:3] == [
        (11, 200_000, 220_000),
        (12, 1_000_000, 60_050),
        (12, None, 60_050),
    ]


def test_register_views_replaces_existing_views(spark, example):
    positions.register_views(example.with_tables(trade=example.trade.limit(0)))
    assert spark.sql("FROM current_shareholder_shares").count() == 0
    positions.register_views(example)
    assert spark.sql("FROM current_shareholder_shares").count() == 7
    assert spark.catalog.getTable("current_stocks_stats").isTemporary


def test_ownership_percentages_round_half_away_from_zero(example):
    assert collect_sorted(
        ownership.authorized_utilization(example), "company_name", "pct_issued"
    ) == [
        ("Acme", 55),
        ("Birch", D("6.01")),
        ("Cedar", None),
    ]
    assert collect_rows(ownership.direct_holder_ownership(example)) == [
        ("Ana", "Ito", "Acme", 50_000, D("45.45"), 25),
        ("Ana", "Ito", "Birch", 50_000, D("83.26"), 5),
        ("Bo", "Kim", "Birch", 10_050, D("16.74"), D("1.01")),
        ("Cy", "Lee", "Birch", -100, D("-0.17"), D("-0.01")),
    ]
    assert collect_rows(ownership.company_cross_holdings(example)) == [
        ("Birch", "Acme", 60_000, D("54.55"), 30)
    ]


def test_direct_holders_sort_by_code_point_with_nulls_last(spark, example):
    direct_holders = make_df(
        spark, "direct_holder", [(5, "A", None), (6, "A", "ash"), (7, "A", "Zed")]
    )
    report = ownership.direct_holder_ownership(
        example.with_tables(direct_holder=direct_holders)
    )
    assert [name for (name,) in collect_rows(report, "last_name")] == [
        "Zed",
        "ash",
        None,
        None,
    ]


def test_block_trade_of_dual_listed_stock_appears_once(example):
    assert collect_sorted(trading.block_trades(example)) == [
        (2, "AC", "Acme", "N", 60_000, 1000, "USD"),
        (3, "ACW", "Acme", "W", 60_000, 800, "EUR"),
    ]


@pytest.mark.parametrize(
    ("as_written", "acme", "birch"),
    [
        (False, "2020-03-05 10:47:09", "2020-05-06 15:20:30"),
        (True, "2020-03-05 10:03:50", "2020-05-06 15:05:30"),
    ],
)
def test_last_trade_per_listing(example, as_written, acme, birch):
    assert collect_rows(trading.last_trade_per_listing(example, as_written)) == [
        ("East", "CE", None),
        ("North", "AC", acme),
        ("North", "BI", birch),
        ("West", "ACW", acme),
    ]


def test_ranking_reports_include_ties(example):
    assert collect_sorted(trading.largest_trade_by_shares(example), "trade_id") == [
        (2,),
        (3,),
    ]
    assert collect_sorted(trading.largest_trade_by_value(example)) == [
        (2, 11, 1000),
        (3, 11, 1000),
    ]
    assert collect_rows(trading.most_traded_stock(example)) == [("Acme", 250_000)]
    leaders = [("North", "AC", 70_000), ("West", "ACW", 60_000)]
    assert collect_rows(trading.top_stock_per_exchange(example)) == leaders


def test_unmatched_top_stock_does_not_fall_back_to_next_rank(example):
    ledger = with_extra_rows(
        example, trade=[(8, 99, "2020-06-01", 900_000, 1, 1, 5, 6)]
    )
    assert trading.largest_trade_by_shares(ledger).isEmpty()
    assert trading.most_traded_stock(ledger).isEmpty()
    assert collect_rows(trading.top_stock_per_exchange(ledger)) == [
        ("West", "ACW", 60_000)
    ]


def test_trades_on_exchange_requires_exact_unique_name(example):
    north_trades = [("Acme", 11), ("Acme", 11), ("Birch", 12)]
    assert collect_sorted(trading.trades_on_exchange(example, "North")) == north_trades
    assert trading.trades_on_exchange(example, "north").isEmpty()
    with pytest.raises(ValueError, match="several exchanges"):
        trading.trades_on_exchange(
            with_extra_rows(example, stock_exchange=[(5, "North", "", 1)]), "North"
        )


def test_trade_largest_holding(example):
    result = collect_rows(
        trading.trade_largest_holding(example), "trade_id", "max_holding"
    )
    assert result == [(2, 60_000), (3, 60_000), (4, 60_000), (6, 50_000)]


def test_next_ids_skip_orphaned_foreign_keys(example):
    ledger = with_extra_rows(
        example, trade=[(8, 20, "2020-06-01", 1, None, None, 30, None)]
    )
    expected = [("shareholder_id", 7, 31), ("stock_id", 13, 21), ("trade_id", 8, 9)]
    assert collect_sorted(ids.key_high_water_marks(ledger)) == expected


def test_direct_holders_and_companies_use_same_id_sequence(spark, example):
    holder_requests = make_df(
        spark,
        "request_id long, first_name string, last_name string",
        [(1, "Di", "")] * 2,
    )
    ledger = holders.register_direct_holders(example, holder_requests).apply_to(example)
    company_requests = make_df(
        spark,
        "request_id long, company_name string, city string, country string",
        [(3, "Fir", "Nowhere", "Japan"), (2, "Elm", "Lyon", "France")],
    )
    ledger = holders.register_companies(ledger, company_requests).apply_to(ledger)
    assert collect_sorted(ledger.shareholder)[7:] == [
        (8, "Direct_Holder"),
        (9, "Company"),
        (10, "Company"),
    ]
    assert collect_sorted(ledger.direct_holder)[3:] == [(8, "Di", None)]
    assert [row[:4] for row in collect_sorted(ledger.company)[4:]] == [
        (9, "Elm", 2, None),
        (10, "Fir", None, None),
    ]


def test_assign_stock_replaces_existing_stock(spark, example):
    requests = make_df(
        spark,
        STOCK_REQUEST_SCHEMA,
        [(1, "Dune", 900, 5, "Yen"), (2, "Acme", 800, 6, "Lira")],
    )
    ledger = stocks.assign_stock(example, requests, AS_OF).apply_to(example)
    companies = collect_sorted(ledger.company)
    assert (companies[0], companies[3]) == (
        (1, "Acme", 1, 15, 6, None),
        (4, "Dune", 1, 14, 5, 3),
    )
    new_authorizations = [(14, MIDNIGHT, None, 900), (15, MIDNIGHT, None, 800)]
    assert collect_sorted(ledger.shares_authorized)[4:] == new_authorizations


def test_declare_stock_skips_existing_stock_and_is_idempotent(spark, example):
    requests = make_df(
        spark,
        STOCK_REQUEST_SCHEMA,
        [(1, "Dune", 900, 5, "Yen"), (2, "Acme", 800, 6, "Yen")],
    )
    first_change = stocks.declare_stock(example, requests, AS_OF)
    outcomes = collect_sorted(
        first_change.outcomes, "request_id", "status", "stock_id", "time_start"
    )
    assert outcomes == [(1, "applied", 14, AS_OF), (2, "skipped", None, None)]
    second_change = stocks.declare_stock(
        first_change.apply_to(example), requests, AS_OF
    )
    assert collect_rows(second_change.outcomes, "status") == [("skipped",)] * 2
    assert second_change.rejected.isEmpty()


def test_list_stock_at_price_does_not_require_exchange_rate(spark, example):
    request = {
        "request_id": 1,
        "company_name": "Birch",
        "exchange_name": "West",
        "price": 50,
    }
    change = listings.list_stock_at_price(
        example, make_df(spark, "ledger_request", [request]), AS_OF
    )
    ledger = change.apply_to(example)
    assert (12, 2, None) in collect_sorted(ledger.stock_listing)
    assert collect_sorted(ledger.stock_price) == [(12, 2, 50, MIDNIGHT, None)]


@pytest.mark.parametrize(
    ("as_written", "price"), [(False, D("0.43")), (True, D("0.50"))]
)
def test_converted_listing(spark, example, as_written, price):
    schema = "request_id long, stock_id long, stock_ex_id long, stock_symbol string"
    requests = make_df(
        spark, schema, [(1, 11, 4, "ACS"), (2, 12, 2, "BIW"), (3, 11, 1, "AC")]
    )
    change = listings.list_stock_converted(example, requests, AS_OF, as_written)
    assert collect_sorted(change.apply_to(example).stock_price) == [
        (11, 4, price, AS_OF, None)
    ]
    assert collect_sorted(change.rejected) == [(2, "not_found"), (3, "duplicate")]


def test_removed_holder_is_excluded_from_report_but_keeps_position(spark, example):
    request = make_df(
        spark,
        "request_id long, first_name string, last_name string",
        [(1, "Cy", "Lee")],
    )
    ledger = holders.remove_direct_holders(example, request).apply_to(example)
    assert ("Lee",) not in collect_rows(
        ownership.direct_holder_ownership(ledger), "last_name"
    )
    assert (7,) in collect_rows(positions.current_positions(ledger), "shareholder_id")
