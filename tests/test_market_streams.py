"""Micro-batch tests for volume alerts, price reactions, halts and stale quotes on synthetic data."""

from datetime import datetime, timedelta
from random import Random

import pytest

from shareledger import Ledger
from shareledger.jobs import streams
from shareledger.sources.partitioned import BUCKETS_CONF, PARTITION_DAYS_CONF
from shareledger.sources.schemas import SCHEMAS
from shareledger.streaming.halts import TradingHalts
from shareledger.streaming.reactions import BlockPriceReactions
from shareledger.streaming.sessions import TradingSessions
from shareledger.streaming.stale_quotes import StaleQuotes
from shareledger.streaming.surveillance import RoundTrips
from shareledger.streaming.volume import VolumeAlerts
from tests.support import (
    assert_matches_sql,
    partitions_read,
    collect_sorted,
    settings,
    stopping_at,
    write_files,
    write_ledger,
)
from tests.test_against_sql import STATEMENTS


def at(hours: float) -> datetime:
    """Return the time `hours` after midnight on the day DST starts in the session time zone."""
    return datetime(2024, 3, 10) + timedelta(hours=hours)


def feed_batches(job, input_dir, **batches):
    """Write one new file for each given source table, then process all available input."""
    source_dfs = []
    for table in job.source_tables:
        write_files(
            input_dir / table, table, *([batches[table]] if table in batches else [])
        )
        source_dfs.append(
            job.spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir / table))
        )
    return job.catch_up(*source_dfs)


def test_closed_windows_are_evicted_from_state_and_corrected_by_late_trades(
    spark, tmp_path
):
    job = VolumeAlerts(Ledger.of(spark), str(tmp_path / "out"), above=100)
    initial_trades = [
        (1, 11, at(2), 60, 1),
        (2, 11, at(2.75), 41, 2),
        (3, 12, at(2), 100, 1),
    ]
    ignored_trades = [(4, 12, at(2), 5, None), (5, 12, at(2), -5, 1)]
    feed_batches(
        job, tmp_path, trade=[*initial_trades, *ignored_trades, (6, 13, at(27), 1, 1)]
    )
    assert collect_sorted(job.result()) == [(11, at(2), at(3), 101, 2, 60)]
    assert job.closed_alerts().isEmpty()

    feed_batches(job, tmp_path, trade=[(7, 13, at(99), 1, 1)])
    assert (
        collect_sorted(job.closed_alerts()) == collect_sorted(job.result())
        and job.late_trades().isEmpty()
    )
    assert job.query.lastProgress.stateOperators[0].numRowsTotal == 4

    resumed_job = VolumeAlerts(Ledger.of(spark), str(tmp_path / "out"), above=100)
    late_trades = [
        (8, 11, at(2.5), 1, 1),
        (9, 12, at(1.25), 1, 1),
        (10, 14, "1969-12-31 12:00", 101, 1),
    ]
    alerts = collect_sorted(
        feed_batches(
            resumed_job, tmp_path, trade=[*late_trades, (11, 13, at(76), 1, 1)]
        )
    )
    assert alerts[:2] == [
        (11, at(2), at(3), 102, 3, 60),
        (12, at(1.25), at(2.25), 101, 2, 100),
    ]
    assert len(alerts) == 6 and collect_sorted(
        resumed_job.late_trades(), "trade_id"
    ) == [(8,), (9,), (10,)]


def test_block_trade_and_quote_join_once_regardless_of_arrival_order(spark, tmp_path):
    job = BlockPriceReactions(Ledger.of(spark), str(tmp_path / "out"))
    quotes = [(11, 1, 2, at(hours)) for hours in (1, 25, 25.01)]
    quotes += [(11, 2, 2, at(2)), (11, 1, 0, at(2))]
    assert feed_batches(
        job, tmp_path, stock_price=[*quotes, (12, 1, 2, at(9000))]
    ).isEmpty()
    trades = [(1, 11, at(1), 60_000, 1, 60_000), (2, 11, at(1), 50_000, 1, 1)]
    feed_batches(job, tmp_path, trade=[*trades, (3, 12, at(1), 60_000, 1)])
    late_quotes = [(11, 1, 2, at(25), at(30)), (11, 1, 3, at(25)), (12, 1, 7, at(2))]
    reactions_df = feed_batches(job, tmp_path, stock_price=late_quotes)
    assert collect_sorted(
        reactions_df, "trade_id", "posted_at", "posted_price", "price_ratio"
    ) == [*[(1, at(25), 2, 2.0), (1, at(25), 3, 3.0), (3, at(2), 7, None)]]


def test_late_quotes_retract_and_update_halts_from_their_event_date_onward(
    spark, tmp_path, monkeypatch
):
    with settings(spark, {PARTITION_DAYS_CONF: 1, BUCKETS_CONF: 1}):
        job = TradingHalts(Ledger.of(spark), str(tmp_path / "out"))

    def feed_and_collect_halts(*quotes):
        prices = [(11, 1, price, at(hours)) for price, hours in quotes]
        result_df = feed_batches(job, tmp_path, stock_price=prices)
        return collect_sorted(
            result_df,
            "halt_start",
            "reference_price",
            "trigger_price",
            "ignored_postings",
        )

    assert feed_and_collect_halts((100, -500), (110, 2), (500, 25.9), (120.99, 26)) == [
        (at(2), 100, 110, 1)
    ]
    with partitions_read(monkeypatch) as scanned_paths:
        assert feed_and_collect_halts((105, 1), (110, 2)) == [(at(25.9), 110, 500, 1)]
    assert scanned_paths and not any("2024-02" in path for path in scanned_paths)
    assert feed_and_collect_halts((600, 25.9), (1, 49), (540, 50)) == [
        (at(25.9), 110, 600, 2),
        (at(50), 600, 540, 0),
    ]


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_volume_alerts,
        streams.stream_trading_halts,
        streams.stream_block_price_reactions,
    ],
)
def test_stream_matches_sql_with_data_arriving_weeks_late(spark, tmp_path, job):
    rng = Random(1)
    hours = [rng.randrange(720 * 4) / 4 for _ in range(1500)]
    hours.sort(key=lambda hour: hour + rng.choice([0, 0, 0, 20, 30, 400]))
    trades = [
        (n, rng.choice([11, 11, 12]), at(hour), rng.choice([1, 25_000, 50_001]), 1, 7)
        for n, hour in enumerate(hours)
    ]
    prices = [
        (rng.choice([11, 11, 12]), 1, rng.randint(99, 112), at(hour)) for hour in hours
    ]
    for table, rows in (("trade", trades), ("stock_price", prices)):
        batches = [rows[n : n + 375] for n in range(0, 1500, 375)]
        write_files(tmp_path / f"{table}.parquet", table, *batches)
    ledger_dir = write_ledger(tmp_path)
    assert_matches_sql(
        job(spark, ledger_dir, batch_bytes=1), STATEMENTS[job], ledger_dir
    )


@pytest.mark.parametrize(
    "job, changed",
    [
        (TradingHalts, {"percent": 5}),
        (TradingHalts, {"duration": timedelta(hours=1)}),
        (VolumeAlerts, {"above": 1}),
        (VolumeAlerts, {"slot_minutes": 5}),
        (TradingSessions, {"gap_minutes": 5}),
        (RoundTrips, {"minutes": 5}),
    ],
)
def test_stream_resumes_only_with_its_original_config(spark, tmp_path, job, changed):
    job(Ledger.of(spark), str(tmp_path))
    with pytest.raises(ValueError, match="was begun with another"):
        job(Ledger.of(spark), str(tmp_path), **changed)
    assert job(Ledger.of(spark), str(tmp_path)).result().isEmpty()


def test_timer_reports_stale_listing_and_late_quotes_update_it(spark, tmp_path):
    def feed_and_collect_gaps(*quotes):
        job = StaleQuotes(Ledger.of(spark), str(tmp_path / "out"), timedelta(hours=10))
        prices = [(stock_id, 1, 5, at(hours)) for stock_id, hours in quotes]
        result_df = feed_batches(
            job, tmp_path, stock_price=[*prices, (11, 1, 0, at(500))]
        )
        return collect_sorted(result_df, "stock_id", "last_posted_at", "resumed_at")

    assert feed_and_collect_gaps((11, 2.5), (12, 12.5)) == []
    assert feed_and_collect_gaps((12, 20)) == [(11, at(2.5), None)]
    assert feed_and_collect_gaps((11, 19), (13, -600_000)) == [
        (11, at(2.5), at(19)),
        (13, at(-600_000), None),
    ]
    assert feed_and_collect_gaps((11, 9), (13, -599_999)) == [(13, at(-599_999), None)]
    assert [stock_id for stock_id, *_ in feed_and_collect_gaps((14, 9_000_000))] == [
        11,
        12,
        13,
    ]
    assert (11, at(21), None) in feed_and_collect_gaps((11, 21))
    with pytest.raises(ValueError, match="another allowed silence"):
        StaleQuotes(Ledger.of(spark), str(tmp_path / "out"))


@pytest.mark.parametrize("just_after", [False, True])
def test_stale_quotes_match_sql_for_out_of_order_feed_after_restart(
    spark, tmp_path, monkeypatch, just_after
):
    rng, job = Random(2), streams.stream_stale_quotes
    # Include consecutive IDs large enough to collide if cast to floating point.
    stock_ids = [11] * 20_000 + [2**60 + n % 20 for n in range(300)]
    rng.shuffle(stock_ids)
    prices = [(stock_id, 1, 5, at(rng.uniform(0, 2000))) for stock_id in stock_ids]
    write_files(
        tmp_path / "stock_price.parquet",
        "stock_price",
        *(prices[n::3] for n in range(3)),
    )
    ledger_dir = write_ledger(tmp_path)
    options = {"out_dir": tmp_path / "out", "batch_bytes": 1}
    with stopping_at(monkeypatch, "batch-1", just_after=just_after):
        job(spark, ledger_dir, **options)
    assert_matches_sql(job(spark, ledger_dir, **options), STATEMENTS[job], ledger_dir)
