"""Compare jobs with dependent requests against a sequential reference implementation."""

import pyarrow.parquet as pq
import pytest

from shareledger import Ledger
from shareledger.jobs import changes
from shareledger.jobs.defaults import RUN_TIME
from shareledger.sources.schemas import LEDGER_SCHEMAS
from tests.sequential import SequentialLedger
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_tables,
    stopping_at,
)


def load_sequential_ledger(ledger_dir: str) -> SequentialLedger:
    return SequentialLedger(read_tables(ledger_dir), RUN_TIME)


def assert_same_ledger(spark, out_dir, expected: SequentialLedger) -> None:
    ledger = Ledger.load(spark, out_dir)
    for table in LEDGER_SCHEMAS:
        assert_same_rows(collect_rows(ledger[table]), expected.rows(table))


def split_outcomes(expected: SequentialLedger) -> list[tuple]:
    statuses = expected.apply("split", "reverse_split")
    return [
        (*outcome, *expected.split_results.get(outcome[0], (None, None)))
        for outcome in statuses.items()
    ]


def test_journal_replay_matches_reference_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "listings"):
        changes.request_journal_replay(spark, awkward_dir, out_dir=tmp_path)
    outcomes = changes.request_journal_replay(spark, awkward_dir, out_dir=tmp_path)

    expected = load_sequential_ledger(awkward_dir)
    assert_same_rows(
        collect_rows(outcomes, "request_id", "status"), expected.apply().items()
    )
    assert len(set(collect_rows(outcomes.filter("status = 'applied'"), "kind"))) == 9
    assert_same_ledger(spark, tmp_path, expected)
    assert Ledger.load(spark, tmp_path).ledger_request.isEmpty()


def test_flotation_matches_reference_after_crash(
    spark, data_dir, tmp_path, monkeypatch
):
    ledger_dir = str(data_dir / "sf0.001")
    with stopping_at(monkeypatch, "stocks", just_after=True):
        changes.company_flotation(spark, ledger_dir, out_dir=tmp_path)
    result = changes.company_flotation(spark, ledger_dir, out_dir=tmp_path)

    expected = load_sequential_ledger(ledger_dir)
    initial_company_count = len(expected.tables["company"])
    assigned = set()
    expected.apply("register_company")
    for request in expected.requests("assign_stock"):
        if (
            request["company_name"] not in assigned
            and expected.assign_stock(request) == "applied"
        ):
            assigned.add(request["company_name"])
    expected.apply("list_at_price")

    assert_same_ledger(spark, tmp_path, expected)
    expected_rows = [
        tuple(
            (
                {"company_name": company["name"]}
                | company
                | authorization
                | listing
                | price
            )[c]
            for c in result.columns
        )
        for company in expected.tables["company"][initial_company_count:]
        for authorization in expected.find(
            "shares_authorized", stock_id=company["stock_id"]
        )
        for listing in expected.find("stock_listing", stock_id=company["stock_id"])
        for price in expected.find("stock_price", stock_id=company["stock_id"])
        if price["stock_ex_id"] == listing["stock_ex_id"]
    ]
    assert expected_rows
    assert_same_rows(collect_rows(result), expected_rows)


def test_compound_splits(spark, awkward_dir, tmp_path):
    outcomes = changes.compound_splits(spark, awkward_dir, out_dir=tmp_path)
    expected = load_sequential_ledger(awkward_dir)
    assert_same_rows(collect_rows(outcomes), split_outcomes(expected))
    assert_same_ledger(spark, tmp_path, expected)


@pytest.mark.parametrize(
    ("commit", "just_after"),
    [
        (RUN_TIME.isoformat(), False),
        (RUN_TIME.isoformat(), True),
        ("staged", True),
        ("gathered", False),
    ],
)
def test_ledger_roundtrip_applies_each_split_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, commit, just_after
):
    with stopping_at(monkeypatch, commit, just_after=just_after):
        changes.ledger_roundtrip(spark, awkward_dir, out_dir=tmp_path)
    ids = collect_rows(Ledger.load(spark, tmp_path).trade, "trade_id")
    assert len(ids) == len(set(ids))
    changes.ledger_roundtrip(spark, awkward_dir, out_dir=tmp_path)

    expected = load_sequential_ledger(awkward_dir)
    split_stock_ids = set()
    for request in sorted(
        expected.requests("split"), key=lambda request: request["stock_id"] or 0
    ):
        if (
            request["stock_id"] not in split_stock_ids
            and expected.split(request) == "applied"
        ):
            split_stock_ids.add(request["stock_id"])
    assert split_stock_ids
    assert_same_ledger(spark, tmp_path, expected)
    parquet_rows = pq.read_table(tmp_path / "trade.parquet").to_pylist()
    assert_same_rows(
        [tuple(row.values()) for row in parquet_rows], expected.rows("trade")
    )
