"""Tests for the jobs that load, merge and repair stored tables."""

from datetime import datetime
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shareledger import Ledger
from shareledger.jobs import maintenance
from shareledger.maintenance.period_close import ARCHIVE_TABLE
from shareledger.maintenance.position_table import PositionTable
from shareledger.maintenance.trade_files import HEADER, TradeFileLoad
from shareledger.plans.accounts_sql import HOLDER_STATEMENTS
from shareledger.plans.positions import nonzero_balances
from shareledger.sources.schemas import SCHEMAS
from shareledger.sources.scratch import materialize
from shareledger.sources.store import Store
from tests.ledgers import WORKED_EXAMPLE
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_rows,
    collect_sorted,
    stopping_at,
    write_ledger,
)


def test_file_load_quarantines_malformed_lines_and_ingests_each_file_once(
    spark, tmp_path
):
    # Deliberately malformed lines, mapped to the expected quarantine reason.
    bad_lines = {
        "3,11,2024-01-01 10:00:00,5,1,9.50,7": "wrong number of fields",
        "4,11,2024-01-01 10:00:00,5,1,9.50,7,8,": "wrong number of fields",
        "": "wrong number of fields",
        "5,11,2024-01-01 10:00:00,5,1,n/a,7,8": "bad price_total",
        "6,11,2024-01-01 10:00:00,5.00001,1,9.50,7,8": "bad shares",
        "7,11,2024-01-01 10:00:00,100000000000000,1,9.50,7,8": "bad shares",
        "8,,2024-01-01 10:00:00,5,1,9.50,7,8": "bad stock_id",
        "9,11,2023-02-29 10:00:00,5,1,9.50,7,8": "bad transaction_time",
        "10,11,2024-01-01 10:00:00+02:00,5,1,9.50,7,8": "bad transaction_time",
        "9223372036854775808,11,2024-01-01 10:00:00,5,1,9.50,7,8": "bad trade_id",
    }
    input_dir = tmp_path / "files"
    out_dir = str(tmp_path / "out")
    input_dir.mkdir()
    valid_line = "1,11,2024-03-10 02:30:00.000001,-0.0001,,,,"
    (input_dir / "a.csv").write_text("\n".join([HEADER, valid_line, *bad_lines]))
    maintenance.load_trade_files(spark, str(input_dir), out_dir=out_dir)
    (input_dir / "b.csv").write_text(
        f"{HEADER}\r\n2,11,2024-01-01T10:00:00,5,1,9.500,7,8\r\n"
    )

    assert collect_sorted(
        maintenance.load_trade_files(spark, str(input_dir), out_dir=out_dir)
    ) == [
        (
            1,
            11,
            datetime(2024, 3, 10, 2, 30, 0, 1),
            D("-0.0001"),
            None,
            None,
            None,
            None,
        ),
        (2, 11, datetime(2024, 1, 1, 10), 5, 1, D("9.5"), 7, 8),
    ]
    quarantined_df = TradeFileLoad(Ledger.of(spark), out_dir).quarantined()
    assert collect_sorted(quarantined_df, "line", "fault") == sorted(bad_lines.items())
    assert all(
        file.endswith("a.csv") for (file,) in collect_rows(quarantined_df, "file")
    )


def test_position_merge_matches_full_rebuild_regardless_of_batch_order(
    spark, awkward_dir, tmp_path
):
    trades_df = Ledger.load(spark, awkward_dir).trade
    batches_dir = tmp_path / "batches"
    trades_df.withColumn("n", F.col("trade_id") % 3).write.partitionBy("n").parquet(
        str(batches_dir)
    )
    for batch_id in (2, 0, 0, 1, 2):
        positions_df = maintenance.merge_positions(
            spark, f"{batches_dir}/n={batch_id}", out_dir=tmp_path / "out"
        )
    rebuild_sql = f"""
        SELECT shareholder_id, stock_id, sum(share_change)::DECIMAL(28,4) AS shares,
               max(transaction_time) AS last_trade_time
        FROM ({HOLDER_STATEMENTS}) GROUP BY ALL HAVING shares <> 0"""
    assert_matches_sql(positions_df, rebuild_sql, awkward_dir)


def test_deduplication_removes_only_double_booked_trades(spark, awkward_dir, tmp_path):
    duplicate_ids = collect_rows(
        maintenance.double_booked_trades(spark, awkward_dir, out_dir=tmp_path),
        "trade_id",
    )
    before, after = (
        collect_sorted(Ledger.load(spark, ledger_dir).trade)
        for ledger_dir in (awkward_dir, tmp_path)
    )
    assert duplicate_ids and after == [
        row for row in before if row[:1] not in duplicate_ids
    ]
    assert maintenance.double_booked_trades(spark, tmp_path).isEmpty()


def test_split_repair_changes_only_the_counterparties(spark, awkward_dir, tmp_path):
    repairs_df = maintenance.split_counterparty_repair(
        spark, awkward_dir, out_dir=tmp_path
    )
    counterparties = {
        row[0]: row[1:]
        for row in collect_rows(repairs_df, "trade_id", "buyer_id", "seller_id")
    }
    before, after = (
        collect_sorted(Ledger.load(spark, ledger_dir).trade)
        for ledger_dir in (awkward_dir, tmp_path)
    )
    assert counterparties and after == [
        row[:6] + counterparties.get(row[0], row[6:]) for row in before
    ]
    assert maintenance.split_counterparty_repair(spark, tmp_path).isEmpty()


def test_price_history_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = collect_sorted(
        maintenance.price_history_merge(spark, awkward_dir, out_dir=tmp_path)
    )
    assert (
        collect_sorted(
            maintenance.price_history_merge(spark, tmp_path, out_dir=tmp_path)
        )
        == first_run
    )


def test_position_merge_bounds_write_amplification_and_storage_growth(
    spark, data_dir, tmp_path
):
    def count_rows_by_file():
        return {
            path: pq.read_metadata(path).num_rows
            for path in tmp_path.glob("**/*.parquet")
        }

    trades_df = Ledger.load(spark, data_dir / "sf0.1").trade
    table = PositionTable(spark, str(tmp_path))
    # Hash trades into batches of about 500, so each batch spans the whole ledger.
    batch_col = F.pmod(F.xxhash64("trade_id"), F.lit(875))
    table.merge("history", trades_df.filter(batch_col >= 30))
    initial_rows = sum(count_rows_by_file().values())
    rows_written = []
    incremental_df = materialize(trades_df.filter(batch_col < 30))
    for batch_id in range(30):
        existing_files = count_rows_by_file()
        table.merge(f"batch {batch_id}", incremental_df.filter(batch_col == batch_id))
        rows_written.append(
            sum(
                count
                for path, count in count_rows_by_file().items()
                if path not in existing_files
            )
        )
        assert sum(count_rows_by_file().values()) < 1.5 * initial_rows
    assert (
        rows_written[0] < initial_rows / 50
        and sum(rows_written) / len(rows_written) < initial_rows / 20
    )
    assert len(Store(spark, tmp_path).partition_names("positions")) <= 5
    expected_df = nonzero_balances(Ledger.of(spark, trade=trades_df)).drop("has_sold")
    assert collect_sorted(table.read().drop("last_trade_time")) == collect_sorted(
        expected_df
    )


def test_period_close_preserves_trades_and_positions_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "close-1"):
        maintenance.ledger_period_close(spark, awkward_dir, out_dir=tmp_path)
    live_rows = collect_sorted(
        maintenance.ledger_period_close(spark, awkward_dir, out_dir=tmp_path)
    )
    assert (
        collect_sorted(
            maintenance.ledger_period_close(spark, tmp_path, out_dir=tmp_path)
        )
        == live_rows
    )

    before = Ledger.load(spark, awkward_dir)
    after = Ledger.load(spark, tmp_path)
    original_trades = collect_sorted(before.trade)
    archived_df = Store(spark, tmp_path).read(ARCHIVE_TABLE, SCHEMAS["trade"])
    assert not archived_df.isEmpty()
    assert (
        collect_sorted(archived_df.union(after.trade))[: len(original_trades)]
        == original_trades
    )
    positions = [
        collect_sorted(nonzero_balances(ledger).drop("has_sold"))
        for ledger in (before, after)
    ]
    assert positions[0] == positions[1]


def test_period_close_fails_when_position_overflows_trade_shares(spark, tmp_path):
    trades = [(n, 11, "2023-01-01", 9 * 10**13, None, None, 5) for n in (1, 2)]
    with pytest.raises(
        Exception, match="holder 5's position in stock 11 fits no trade"
    ):
        maintenance.ledger_period_close(spark, write_ledger(tmp_path, trade=trades))


def test_delete_by_id_preserves_same_name_holders_and_trades(spark, tmp_path):
    holders = [*WORKED_EXAMPLE["direct_holder"], (8, "Ana", "Ito")]
    ledger_dir = write_ledger(
        tmp_path / "ledger", **WORKED_EXAMPLE | {"direct_holder": holders}
    )
    ids_dir = str(tmp_path / "ids")
    make_df(
        spark, "shareholder_id int", [(5,), (5,), (2,), (99,), (None,)]
    ).write.parquet(ids_dir)
    report_df = maintenance.remove_holders_by_id(
        spark, ledger_dir, ids_dir=ids_dir, out_dir=ledger_dir
    )
    assert collect_sorted(report_df) == [
        (2, "applied", True, False, True, 2, 12),
        (5, "applied", True, True, False, 4, None),
        (99, "not_found", False, False, False, 0, None),
    ]
    rerun_df = maintenance.remove_holders_by_id(
        spark, ledger_dir, ids_dir=ids_dir, out_dir=ledger_dir
    )
    assert collect_sorted(rerun_df, "status") == [("not_found",)] * 3
    ledger = Ledger.load(spark, ledger_dir)
    assert collect_sorted(ledger.direct_holder) == holders[1:]
    assert [ledger[table].count() for table in ("shareholder", "company", "trade")] == [
        5,
        3,
        7,
    ]


def test_holder_merge_resolves_transitive_fuzzy_matches_to_one_record(spark, tmp_path):
    trade_specs = [(11, 3, 9), (11, 9, 1), (12, 2, 3), (13, 2, None)]
    ledger_dir = write_ledger(
        tmp_path,
        direct_holder=[
            (1, "Ana", "Ito"),
            (2, "ana ", "Itto"),
            (3, "Ana", "Ittor"),
            (9, "Bo", "Ito"),
        ],
        shareholder=[(n, "Direct_Holder") for n in (2, 3, 9)],
        trade=[
            (n, stock_id, "2024-01-01", 5, 1, 7, *parties)
            for n, (stock_id, *parties) in enumerate(trade_specs)
        ],
    )
    merged_df = maintenance.merge_duplicate_holders(
        spark, ledger_dir, out_dir=ledger_dir
    )
    assert collect_sorted(merged_df) == [(2, 1, 2, 1), (3, 1, 2, 1)]
    assert maintenance.merge_duplicate_holders(
        spark, ledger_dir, out_dir=ledger_dir
    ).isEmpty()
    ledger = Ledger.load(spark, ledger_dir)
    assert [row[-2:] for row in collect_sorted(ledger.trade)] == [
        (1, 9),
        (9, 1),
        (1, 1),
        (1, None),
    ]
    assert collect_sorted(ledger.shareholder) == [
        (1, "Direct_Holder"),
        (9, "Direct_Holder"),
    ]
    assert collect_sorted(ledger.direct_holder, "direct_holder_id") == [(1,), (9,)]
