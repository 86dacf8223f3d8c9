"""Tests for inferring past stock splits from the trade history."""

from datetime import datetime

import pytest
from shareledger.operators.ordered import MIN_SEGMENT_ROWS
from shareledger.plans.split_history import past_splits, split_adjusted_prices
from shareledger.sources.scratch import materialize
from tests.support import assert_same_rows, make_ledger, collect_rows, settings

MARCH = datetime(2024, 3, 1)
MAY = datetime(2024, 5, 1)


def test_issuance_to_sole_holder_is_ambiguous_and_to_subset_is_not_a_split(spark):
    issuances = [
        (50, "2024-01-01", 2),
        (50, MAY, 2),
        *[(51, "2024-01-01", n) for n in (2, 3, 4)],
    ]
    issuances += [(51, MAY, 2), (51, MAY, 3)]
    ledger = make_ledger(
        spark,
        company=[(500, "Acme", None, 50), (510, "Birch", None, 51)],
        shareholder=[(holder, "Direct_Holder") for holder in (2, 3, 4)],
        stock_price=[(50, 1, 10, MARCH)],
        trade=[
            (n, stock, day, 10, None, None, holder, stock * 10)
            for n, (stock, day, holder) in enumerate(issuances)
        ],
    )
    assert collect_rows(past_splits(ledger)) == [(50, MAY, 2.0, 1, False, True)]
    assert collect_rows(
        split_adjusted_prices(ledger), "adjusted_price", "doubtful"
    ) == [(10.0, True)]


@pytest.mark.parametrize("segment_rows", [2, 10, 1000])
@pytest.mark.parametrize("broadcast_entries", [0, 1000])
def test_only_prior_positions_of_registered_holders_rule_out_a_split(
    spark, monkeypatch, segment_rows, broadcast_entries
):
    """Holders 2 and 3 double their shares in May. Holder 4 is registered and holder 9 is not."""
    other_trades_by_stock = {
        50: [(MARCH, 4, 5)],
        51: [(MARCH, 9, 5)],
        52: [(MAY, 4, 5)],
        53: [(MARCH, 4, 5), (MAY, 4, -5)],
        54: [(MARCH, 4, 5), (MARCH, 4, -5)] * 12,
        55: [(MARCH, 4, -5), *[(MARCH, 4, 5), (MARCH, 4, -5)] * 12],
    }
    issuances = [(day, holder, 10) for day in (MARCH, MAY) for holder in (2, 3)]
    trades = [
        (stock, day, shares, None, price, holder, stock * 10)
        for stock, priced_trades in other_trades_by_stock.items()
        for price, batch in [(1, priced_trades), (None, issuances)]
        for day, holder, shares in batch
    ]
    ledger = make_ledger(
        spark,
        company=[(stock * 10, None, None, stock) for stock in other_trades_by_stock],
        shareholder=[
            *[(holder, "Direct_Holder") for holder in (2, 3, 4)],
            *[(stock * 10, "Company") for stock in other_trades_by_stock],
        ],
        trade=[(n, *trade) for n, trade in enumerate(trades)],
    )
    monkeypatch.setattr(
        "shareledger.plans.split_history._MAX_BROADCAST_ENTRIES", broadcast_entries
    )
    with settings(spark, {MIN_SEGMENT_ROWS: segment_rows}):
        actual = collect_rows(past_splits(ledger))
    assert_same_rows(
        actual, [(stock, MAY, 2.0, 2, False, False) for stock in (51, 52, 54)]
    )
