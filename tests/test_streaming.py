"""Test that streams match batch results despite late data and crashes before or after a commit."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shareledger import Ledger
from shareledger.jobs import publishing, streams
from shareledger.sources.feeds import TableReplacedError
from shareledger.sources.ledger import open_writable_store
from shareledger.sources.partitioned import BUCKETS_CONF, PARTITION_DAYS_CONF
from shareledger.sources.schemas import SCHEMAS
from shareledger.sources.store import Store
from shareledger.streaming.boards import DailyVolumeLeaders
from shareledger.streaming.intake import TradeIngest
from shareledger.streaming.sessions import TradingSessions
from shareledger.streaming.surveillance import BlockTrades, RoundTrips
from tests.ledgers import WORKED_EXAMPLE
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_rows,
    partitions_read,
    read_tables,
    collect_sorted,
    settings,
    stopping_at,
    write_files,
    write_ledger,
)
from tests.test_against_sql import STATEMENTS


@pytest.fixture(scope="module")
def delivered_dir(awkward_dir, tmp_path_factory):
    """Write the edge-case ledger with its trades and prices split into three files each."""
    tables = read_tables(awkward_dir)
    ledger_dir = tmp_path_factory.mktemp("delivered")
    for table in ("trade", "stock_price"):
        write_files(
            ledger_dir / f"{table}.parquet",
            table,
            *[tables[table][n::3] for n in range(3)],
        )
    return write_ledger(ledger_dir, **tables)


@pytest.mark.parametrize(
    ("job", "just_after"),
    [
        (streams.stream_positions, True),
        (streams.stream_authorized_headroom, False),
        (streams.stream_latest_prices, True),
        (streams.stream_daily_volume_leaders, False),
        (streams.stream_trading_sessions, True),
        (streams.stream_round_trips, False),
        (streams.stream_trade_ingest, True),
        (streams.stream_volume_alerts, True),
        (streams.stream_trading_halts, False),
    ],
)
def test_stream_resumes_after_crash(
    spark, delivered_dir, tmp_path, monkeypatch, job, just_after
):
    with stopping_at(monkeypatch, "batch-1", just_after=just_after):
        job(spark, delivered_dir, out_dir=tmp_path, batch_bytes=1)
    result = job(spark, delivered_dir, out_dir=tmp_path, batch_bytes=1)
    assert_matches_sql(result, STATEMENTS[job], delivered_dir)


def make_trade_stream(spark, input_dir: Path, *batches: list):
    """Add one file per batch to ``input_dir`` and return a streaming DataFrame of its trades."""
    write_files(input_dir, "trade", *batches)
    return spark.readStream.schema(SCHEMAS["trade"]).parquet(str(input_dir))


def test_block_trade_alerts_are_appended_once(spark, example, tmp_path):
    job = BlockTrades(example, str(tmp_path / "out"))
    trades = WORKED_EXAMPLE["trade"]
    assert collect_sorted(
        job.catch_up(make_trade_stream(spark, tmp_path / "in", trades[:2])), "trade_id"
    ) == [(2,)]
    alerts = job.catch_up(make_trade_stream(spark, tmp_path / "in", trades[2:]))
    assert collect_sorted(alerts, "trade_id") == [(2,), (3,)]


def test_late_trade_merges_two_sessions(spark, example, tmp_path):
    def make_trades(*times):
        return [(0, 11, f"2024-01-01 {time}", 10, 1, None, 5, None) for time in times]

    job = TradingSessions(example, str(tmp_path / "out"))
    sessions = job.catch_up(
        make_trade_stream(
            spark, tmp_path / "in", make_trades("10:00", "11:00", "11:30:00.000001")
        )
    )
    assert sessions.count() == 3
    merged_sessions = job.catch_up(
        make_trade_stream(spark, tmp_path / "in", make_trades("10:30"))
    )
    assert collect_sorted(merged_sessions, "trades", "shares") == [(1, 10), (3, 30)]


def test_correction_reranks_stocks_outside_the_batch(spark, example, tmp_path):
    def make_trades(*stock_volumes):
        return [(0, stock, "2024-01-01", shares, 1) for stock, shares in stock_volumes]

    job = DailyVolumeLeaders(example, str(tmp_path / "out"))
    job.catch_up(
        make_trade_stream(
            spark, tmp_path / "in", make_trades((11, 30), (12, 20), (13, 20))
        )
    )
    leaders = job.catch_up(
        make_trade_stream(spark, tmp_path / "in", make_trades((11, -15)))
    )
    assert collect_sorted(leaders, "stock_id") == [(12,), (13,)]


def test_registration_requests_are_deduplicated_across_batches(
    spark, tmp_path, monkeypatch
):
    def make_requests(*request_ids):
        template = {"kind": "register_holder", "first_name": "Di", "last_name": ""}
        return [template | {"request_id": request_id} for request_id in request_ids]

    ledger_dir = tmp_path / "ledger"
    out_dir = tmp_path / "out"
    batches = [
        make_requests(30, 10, 10),
        make_requests(10, 20),
        [{"request_id": 5, "kind": "split"}],
        make_requests(20, 1),
    ]
    write_files(ledger_dir / "ledger_request.parquet", "ledger_request", *batches)
    write_ledger(ledger_dir, **WORKED_EXAMPLE)
    with stopping_at(monkeypatch, "batch-1", just_after=True):
        streams.stream_holder_registrations(
            spark, ledger_dir, out_dir=out_dir, batch_bytes=1
        )
    result = streams.stream_holder_registrations(
        spark, ledger_dir, out_dir=out_dir, batch_bytes=1
    )

    assert dict(collect_rows(result, "request_id", "shareholder_id")) == {
        10: 8,
        30: 9,
        20: 10,
        1: 11,
    }
    ledger = Ledger.load(spark, out_dir)
    assert collect_sorted(ledger.shareholder)[7:] == [
        (n, "Direct_Holder") for n in range(8, 12)
    ]
    assert collect_sorted(ledger.direct_holder)[3:] == [
        (n, "Di", None) for n in range(8, 12)
    ]


def test_two_streams_append_to_same_ledger_sequentially(spark, tmp_path):
    requests = [{"request_id": 1, "kind": "register_holder"}]
    ledger_dir = write_ledger(
        tmp_path / "ledger", **WORKED_EXAMPLE, ledger_request=requests
    )
    streams.stream_holder_registrations(spark, ledger_dir, out_dir=ledger_dir)
    purchases = [(buyer, 11, "2024-01-01", 5, 1, None, buyer, 5) for buyer in (8, 9)]
    ingest = TradeIngest(Ledger.load(spark, ledger_dir), ledger_dir)
    statuses = ingest.catch_up(make_trade_stream(spark, tmp_path / "in", purchases))

    assert collect_sorted(statuses, "trade_id", "status") == [
        (8, "accepted"),
        (9, "unknown_holder"),
    ]
    assert collect_sorted(Ledger.load(spark, ledger_dir).trade, "trade_id") == [
        (n,) for n in range(1, 9)
    ]


@pytest.mark.parametrize(
    ("job", "table", "files"),
    [
        (streams.stream_trade_ingest, "trade", 1),
        (streams.stream_positions, "trade", 6),
        (streams.stream_block_trades, "trade", 1),
        (streams.stream_latest_prices, "stock_price", 1),
    ],
)
def test_stream_resumes_after_append_to_source_table(
    spark, awkward_dir, tmp_path, job, table, files
):
    tables = read_tables(awkward_dir)
    ledger_dir = tmp_path / "a ledger"
    out_dir = tmp_path / "out"
    initial_rows = tables[table][::2]
    new_rows = tables[table][1::2]
    if files > 1:
        write_files(
            ledger_dir / f"{table}.parquet",
            table,
            *[initial_rows[n::files] for n in range(files)],
        )
    job(
        spark,
        write_ledger(ledger_dir, **tables | {table: initial_rows}),
        out_dir=out_dir,
    )
    Store(spark, ledger_dir).commit(
        "more rows", {table: make_df(spark, table, new_rows)}
    )

    assert_matches_sql(
        job(spark, ledger_dir, out_dir=out_dir), STATEMENTS[job], awkward_dir
    )
    assert len(list(out_dir.glob("checkpoints/*/commits/[0-9]*"))) == 2


def test_stream_includes_partition_columns(spark, example, tmp_path):
    example.trade.write.partitionBy("stock_ex_id").parquet(
        str(tmp_path / "trade.parquet")
    )
    alerts = streams.stream_block_trades(
        spark, write_ledger(tmp_path, **WORKED_EXAMPLE)
    )
    assert collect_sorted(alerts, "trade_id") == [(2,), (3,)]


def test_backfill_batches_committed_files_in_single_query(
    spark, example, tmp_path, monkeypatch
):
    ledger_dir = write_ledger(tmp_path / "ledger", **WORKED_EXAMPLE)
    derived_dir = tmp_path / "second"
    Store(spark, ledger_dir).commit(
        "two more", {"trade": example.trade.limit(2).coalesce(1)}
    )
    with stopping_at(monkeypatch, "abandoned"):
        Store(spark, ledger_dir).commit("abandoned", {"trade": example.trade})
    open_writable_store(spark, ledger_dir, derived_dir).commit(
        "one more", {"trade": example.trade.limit(1)}
    )
    job = TradeIngest(example, str(tmp_path / "out"))
    assert job.backfill(derived_dir, batch_bytes=1).count() == 10
    assert [batch.numInputRows for batch in job.query.recentProgress] == [7 + 2, 1]


@pytest.mark.parametrize("by_commit", [True, False])
def test_stream_fails_if_source_table_is_replaced(spark, example, tmp_path, by_commit):
    ledger_dir = write_ledger(tmp_path / "ledger", **WORKED_EXAMPLE)
    streams.stream_block_trades(spark, ledger_dir, out_dir=tmp_path / "out")
    if by_commit:
        Store(spark, ledger_dir).commit("rewrite", replace={"trade": example.trade})
    else:
        pq.write_table(example.trade.limit(3).toArrow(), f"{ledger_dir}/trade.parquet")
    with pytest.raises(TableReplacedError, match="new output folder"):
        streams.stream_block_trades(spark, ledger_dir, out_dir=tmp_path / "out")


@pytest.mark.parametrize(
    ("job_type", "table", "columns", "expected"),
    [
        (RoundTrips, "seen", ["first_trade_id", "second_trade_id"], (10, 99)),
        (TradingSessions, "sessions", ["shareholder_id", "trades"], (5, 2)),
        (DailyVolumeLeaders, "volumes", ["shares", "trades"], (20, 2)),
    ],
)
def test_late_trade_reads_and_rewrites_only_its_date_partition(
    spark, example, tmp_path, monkeypatch, job_type, table, columns, expected
):
    with settings(spark, {PARTITION_DAYS_CONF: 1, BUCKETS_CONF: 1}):
        job = job_type(example, str(tmp_path / "out"))
    history = [
        (day, 11, f"2024-01-{day:02} 12:00", 10, 1, None, 5, 6) for day in range(1, 31)
    ]
    job.catch_up(make_trade_stream(spark, tmp_path / "in", history))
    paths_before = set(job.store.partition_paths(table))
    late_stream = make_trade_stream(
        spark, tmp_path / "in", [(99, 11, "2024-01-10 12:20", 10, 1, None, 6, 5)]
    )
    with partitions_read(monkeypatch) as read_paths:
        job.start(late_stream, availableNow=True).awaitTermination()
    rewritten_paths = paths_before ^ set(job.store.partition_paths(table))

    assert len(paths_before) == 30 and read_paths and rewritten_paths
    assert all("2024-01-10" in path for path in {*read_paths, *rewritten_paths})
    assert expected in collect_sorted(job.result(), *columns)


def test_active_trader_estimate_includes_appended_trades(spark, tmp_path):
    def estimate_total_traders():
        estimates = publishing.approx_active_traders(
            spark, ledger_dir, out_dir=tmp_path / "out"
        )
        return estimates.filter("stock_ex_id IS NULL").first().active_holders

    ledger_dir = write_ledger(tmp_path / "ledger", **WORKED_EXAMPLE)
    assert estimate_total_traders() == 4
    new_trades = [
        (8, 11, "2020-06-01", 1, 1, None, 70, 5),
        (9, 11, "2020-03-05", 1, 1, None, 71, 6),
    ]
    Store(spark, ledger_dir).commit(
        "more rows", {"trade": make_df(spark, "trade", new_trades)}
    )
    assert estimate_total_traders() == 6
