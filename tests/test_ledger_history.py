"""Tests for ID high-water marks, ledger version diffs and request feed ingestion."""

import json
from datetime import datetime
from decimal import Decimal as D

import pytest

from shareledger import Ledger
from shareledger.changes.ids import key_high_water_marks
from shareledger.jobs import changes, maintenance
from shareledger.maintenance.request_feed import RequestFeedLoad
from shareledger.maintenance.versions import AuditTrail
from shareledger.sources.schemas import LEDGER_SCHEMAS
from tests.ledgers import WORKED_EXAMPLE
from tests.support import make_df, sort_rows, read_tables, collect_sorted, write_ledger


def next_ids(spark, ledger_dir):
    return dict(
        collect_sorted(
            key_high_water_marks(Ledger.load(spark, ledger_dir)), "key_name", "next_id"
        )
    )


def test_deleted_ids_are_not_reused_in_ledger_copies(spark, tmp_path):
    ledger_dir = write_ledger(
        tmp_path / "ledger",
        company=[(1, "Acme", 1, 11), (40, "Birch", 1, 70)],
        trade=[(n, 11, "2024-01-01", 5, 1, None, 1) for n in (1, 90)],
        ledger_request=[{"request_id": 1, "kind": "register_holder"}],
    )
    make_df(spark, "shareholder_id long", [(40,)]).write.parquet(
        ids_dir := str(tmp_path / "ids")
    )
    maintenance.remove_holders_by_id(
        spark, ledger_dir, ids_dir=ids_dir, out_dir=ledger_dir
    )
    maintenance.double_booked_trades(spark, ledger_dir, out_dir=tmp_path / "second")
    Ledger.load(spark, tmp_path / "second").save(copy_dir := str(tmp_path / "copy"))
    assert next_ids(spark, copy_dir) == {
        "shareholder_id": 41,
        "stock_id": 71,
        "trade_id": 91,
    }
    requests_dir = f"{ledger_dir}/ledger_request.parquet"
    changes.register_direct_holders(
        spark, copy_dir, out_dir=copy_dir, requests_dir=requests_dir
    )
    issued_df = maintenance.issued_holder_ids(spark, copy_dir)
    assert collect_sorted(issued_df) == [(41, 1, "Direct_Holder", "live", None)]


def test_ids_are_not_reused_after_archiving_or_delete_by_name(spark, tmp_path):
    removal_request = {
        "request_id": 1,
        "kind": "remove_holder",
        "first_name": "Ana",
        "last_name": "Ito",
    }
    ledger_dir = write_ledger(
        tmp_path,
        direct_holder=[(50, "Ana", "Ito")],
        trade=[
            (1, 11, "2024-02-01", 5, 1, None, 2),
            (90, 70, "2023-01-01", 5, 1, None, 3, 3),
        ],
        ledger_request=[removal_request],
    )
    changes.remove_direct_holders(spark, ledger_dir, out_dir=ledger_dir)
    assert (
        maintenance.ledger_period_close(spark, ledger_dir, out_dir=ledger_dir).count()
        == 1
    )
    assert next_ids(spark, ledger_dir) == {
        "shareholder_id": 51,
        "stock_id": 71,
        "trade_id": 91,
    }


def test_applying_audit_trail_to_old_version_reproduces_new_version(spark, tmp_path):
    posted_at = datetime(2024, 3, 10, 2, 30)
    quote = (11, 1, None, "2024-03-10 02:30")
    prices = [quote] * 3 + [(12, 1, 5, posted_at)]
    older_dir = write_ledger(tmp_path / "older", **WORKED_EXAMPLE, stock_price=prices)
    changed_tables = {
        "stock_price": [
            quote,
            (12, 1, 5, posted_at),
            *[(12, 1, 6, posted_at)] * 25_000,
            (13, 1, 6, posted_at),
        ],
        "place": [(2, "Lyon", "France"), (1, "osaka", "Japan")],
        "currency_conversion": WORKED_EXAMPLE["currency_conversion"][:-1],
        "trade": WORKED_EXAMPLE["trade"][::-1],
    }
    newer_dir = write_ledger(tmp_path / "newer", **WORKED_EXAMPLE | changed_tables)
    out_dir = tmp_path / "out"
    summary_df = maintenance.ledger_version_diff(
        spark, older_dir, newer_dir=newer_dir, out_dir=out_dir
    )
    assert collect_sorted(summary_df) == [
        ("currency_conversion", 3, 1, None, "deleted", 1, 0),
        ("place", 1, None, None, "updated", 1, 1),
        ("stock_price", 11, 1, posted_at, "updated", 2, 0),
        ("stock_price", 12, 1, posted_at, "updated", 0, 25_000),
        ("stock_price", 13, 1, posted_at, "inserted", 0, 1),
    ]
    rebuilt = AuditTrail(spark, out_dir).apply_to(Ledger.load(spark, older_dir))
    expected = read_tables(newer_dir)
    for table in LEDGER_SCHEMAS:
        assert collect_sorted(rebuilt[table]) == sort_rows(
            tuple(row.values()) for row in expected[table]
        )


def test_audit_trail_rejects_output_dir_built_from_other_versions(spark, tmp_path):
    (tmp_path / "_made_from").write_text("two other ledgers")
    with pytest.raises(ValueError, match="other input"):
        AuditTrail.between(Ledger.of(spark), Ledger.of(spark), str(tmp_path))


def make_request_line(
    request_id="1", time='"2024-03-10T02:30:00.000001"', kind='"split"', arguments="{}"
):
    envelope = f'"request_id":{request_id},"kind":{kind},"submitted_at":{time}'
    return f'{{{envelope},"arguments":{arguments}}}'


# Synthetic malformed lines with one defect each, mapped to the expected quarantine reason.
BAD_LINES = {
    **dict.fromkeys(
        [
            "",
            "null",
            "[]",
            make_request_line()[:-1],
            make_request_line() + " x",
            make_request_line() + "]",
            f"{make_request_line()},{make_request_line()}",
        ],
        "not one complete object",
    ),
    make_request_line(arguments='{"price":1,"price":2}'): "not one complete object",
    '{"kind":"split","submitted_at":"2024-01-01"}': "no request_id",
    make_request_line(kind="null"): "no kind",
    make_request_line(kind="7"): "bad kind",
    make_request_line(request_id='"1"'): "bad request_id",
    make_request_line(request_id="1.5"): "bad request_id",
    make_request_line(request_id=str(2**63)): "bad request_id",
    make_request_line(time='"2024-01-01T00:00:00+02:00"'): "bad submitted_at",
    make_request_line(time='"2024-02-30"'): "bad submitted_at",
    make_request_line(arguments="[1]"): "bad arguments",
    make_request_line(arguments='{"factor":"n/a"}'): "bad factor",
    make_request_line(arguments='{"price":1.005}'): "bad price",
    make_request_line(arguments='{"price":1e-3}'): "bad price",
    make_request_line(arguments='{"authorized":100000000000000}'): "bad authorized",
    make_request_line(arguments='{"stock_id":true}'): "bad stock_id",
    make_request_line(arguments='{"city":{"name":"Lyon"}}'): "bad city",
}


def test_request_feed_load_is_lossless_idempotent_and_quarantines_bad_lines(
    spark, tmp_path
):
    names = {"first_name": ' Zoë\n"😀', "last_name": ""}
    decimal_args = '{"price":9999999999999999.99,"factor":25e-1,"authorized":1.50000,"colour":"red"}'
    valid_lines = [
        make_request_line(str(2**63 - 1), arguments=decimal_args),
        make_request_line("3", arguments="null"),
    ]
    valid_lines.append(
        make_request_line("2", kind='"register_holder"', arguments=json.dumps(names))
    )
    ledger_dir = write_ledger(tmp_path / "ledger", **WORKED_EXAMPLE)
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "a.json").write_text(
        "\n".join([*BAD_LINES, valid_lines[0], *valid_lines[:2]])
    )
    assert (
        maintenance.load_request_feed(spark, feed_dir, out_dir=ledger_dir).count() == 2
    )
    (feed_dir / "b.json").write_text("\n".join(valid_lines))
    for _ in range(2):
        queued_df = maintenance.load_request_feed(spark, feed_dir, out_dir=ledger_dir)

    assert collect_sorted(
        queued_df, "request_id", *names, "price", "factor", "authorized"
    ) == [
        (2, *names.values(), None, None, None),
        (3, None, None, None, None, None),
        (2**63 - 1, None, None, D("9999999999999999.99"), D("2.5"), D("1.5")),
    ]
    assert set(collect_sorted(queued_df, "submitted_at")) == {
        (datetime(2024, 3, 10, 2, 30, 0, 1),)
    }
    quarantined_df = RequestFeedLoad(Ledger.of(spark), ledger_dir).quarantined()
    assert collect_sorted(quarantined_df, "line", "fault") == sorted(BAD_LINES.items())
    assert collect_sorted(
        changes.register_direct_holders(spark, ledger_dir), "request_id"
    ) == [(2,)]
