"""Check shuffle volume, materialized data and state size of expensive jobs on synthetic data."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger import Ledger
from shareledger.jobs import reports
from shareledger.maintenance.versions import AuditTrail
from shareledger.operators.pagerank import page_rank
from shareledger.operators.similarity import find_candidate_pairs
from shareledger.operators.spread import ROWS_PER_TASK
from shareledger.plans import risk, risk_sql, split_history
from shareledger.plans.market import daily_net_settlement
from shareledger.plans.network import circular_trades
from shareledger.streaming import stale_quotes_sql, volume_sql
from shareledger.streaming.reactions import BlockPriceReactions
from shareledger.streaming.sessions import TradingSessions
from shareledger.streaming.stale_quotes import StaleQuotes
from shareledger.streaming.volume import VolumeAlerts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_ledger,
    collect_sorted,
    settings,
    tables_written,
    write_files,
    write_ledger,
)


@pytest.fixture(scope="module")
def ledger_dir(data_dir):
    return str(data_dir / "sf0.001")


def test_portfolio_performance_does_not_materialize_trades(
    spark, ledger_dir, monkeypatch
):
    with tables_written(monkeypatch) as writes:
        reports.monthly_portfolio_performance(spark, ledger_dir)
    assert not any("trade_id" in table.column_names for _, table in writes)


def test_common_members_cause_few_false_positives_and_no_missed_pairs(spark):
    schema = "set_id int, member int, size int"
    dissimilar = [
        (n, member, 6)
        for n in range(400)
        for member in (-1, -2, -3, n, n + 400, n + 800)
    ]
    similar = [(n, member, 3) for n in range(2000, 2100) for member in (-1, -2, n)]
    candidates_df = find_candidate_pairs(
        make_df(spark, schema, dissimilar + similar), 50, 1e-6
    )
    pairs = set(collect_sorted(candidates_df, "set_a", "set_b"))
    assert pairs >= {(a, b) for b in range(2000, 2100) for a in range(2000, b)}
    assert sum(b < 400 for _, b in pairs) < 0.04 * 400 * 399 / 2


def test_session_batch_is_shuffled_and_written_once(spark, tmp_path, monkeypatch):
    job = TradingSessions(Ledger.of(spark), str(tmp_path))
    trades = [(n, 11, f"2024-01-02 10:{n}0", 1, 1, 1, 5, 6) for n in range(3)]
    with tables_written(monkeypatch) as writes:
        job.commit(job.transform(make_df(spark, "trade", trades)), "batch")
    assert [plan.count("Exchange") for plan, _ in writes] == [1]
    assert collect_sorted(job.result(), "shareholder_id", "trades") == [(5, 3), (6, 3)]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        metric = node.metrics().get("shuffleRecordsWritten")
        child_total = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_losses_per_scenario_are_not_shuffled(spark):
    holders = range(100, 600)
    ledger = make_ledger(
        spark,
        trade=[(n, 11, "2022-01-03", 2, 1, 1, n, 1) for n in holders],
        shareholder=[(n, "Direct_Holder") for n in holders],
        company=[(1, None, None, 11)],
        stock_price=[(11, 1, 20, "2022-01-03"), (11, 1, 10, "2023-12-01")],
        stock_exchange=[(1, "X", "X", 1)],
        currency_conversion=[(1, 1, 1)],
    )
    result_df = risk.portfolio_value_at_risk(ledger)
    assert count_shuffled_rows(result_df) < 2 * len(holders)
    assert collect_sorted(result_df) == [(n, 20.0, 0.0, 2.0) for n in holders]


def test_partial_aggregation_of_wide_portfolios_matches_sql(
    spark, ledger_dir, monkeypatch
):
    monkeypatch.setattr(risk, "_WIDE_PORTFOLIO", 3)
    result_df = reports.portfolio_value_at_risk(spark, ledger_dir)
    assert_matches_sql(result_df, risk_sql.PORTFOLIO_VALUE_AT_RISK, ledger_dir)


def test_windows_closed_during_backfill_bypass_state_store(spark, tmp_path):
    times = [datetime(2024, 1, 1) + timedelta(minutes=20 * n) for n in range(3000)]
    trades = [(n, 11, time, 20_000, 1) for n, time in enumerate(times)]
    write_files(tmp_path / "trade.parquet", "trade", trades[:2925], trades[2925:])
    input_dir = write_ledger(tmp_path)
    job = VolumeAlerts(Ledger.of(spark), str(tmp_path / "out"))
    assert_matches_sql(
        job.backfill(input_dir, batch_bytes=1), volume_sql.VOLUME_ALERTS, input_dir
    )
    rows_updated = [
        batch.stateOperators[0].numRowsUpdated for batch in job.query.recentProgress
    ]
    assert 0 < sum(rows_updated) < 200


def test_page_rank_iterates_over_blocks_instead_of_nodes(spark, monkeypatch):
    cycle_df = make_df(
        spark, "source int, target int", [(n, (n + 1) % 2000) for n in range(2000)]
    )
    with tables_written(monkeypatch) as writes:
        scores_df = page_rank(cycle_df)
    plan, last_iteration = writes[-1]
    assert "Join" not in plan and last_iteration.num_rows < 50
    assert_same_rows(collect_sorted(scores_df), [(n, 1 / 2000) for n in range(2000)])


def test_version_diff_uses_bounded_partitions(spark, tmp_path, monkeypatch):
    older, newer = (
        make_ledger(spark, place=[(n,) for n in range(k, k + 100)]) for k in (0, 1)
    )
    tasks = max(spark.sparkContext.defaultParallelism, 20)
    with settings(spark, {ROWS_PER_TASK: 10}), tables_written(monkeypatch) as writes:
        audit_trail = AuditTrail.between(older, newer, str(tmp_path / "trail"))
    (plan,) = [
        plan for plan, table in writes if {"city", "surplus"} <= {*table.column_names}
    ]
    assert plan.index("partial_sum") < plan.index(f", {tasks}), REPARTITION_BY_NUM")
    changes = collect_sorted(audit_trail.summary(newer), "first_id", "change")
    assert changes == [(0, "deleted"), (100, "inserted")]


def test_sources_of_different_sizes_backfill_in_same_micro_batches(spark, tmp_path):
    trade_batches = [[(n, 11, "2024-01-02 10:00", 60_000, 1, 1)] for n in range(8)]
    price_batches = [[(11, 1, price, "2024-01-02 11:00")] for price in (1, 2)]
    write_files(tmp_path / "trade.parquet", "trade", *trade_batches)
    write_files(tmp_path / "stock_price.parquet", "stock_price", *price_batches)
    max_file_bytes = max(
        file.stat().st_size for file in (tmp_path / "trade.parquet").iterdir()
    )
    job = BlockPriceReactions(Ledger.of(spark), str(tmp_path / "out"))
    pairs_df = job.backfill(
        write_ledger(tmp_path), {"trade": 4 * max_file_bytes, "stock_price": 1}
    )
    assert pairs_df.count() == 16 and len(job.query.recentProgress) == 2


def ledger_with_one_split(spark) -> Ledger:
    purchases = [(n, 11, "2024-01-02", 1, 1, 1, 5 + n % 2, 1) for n in range(200)]
    split_trades = [
        (200 + n, 11, "2024-02-01", 100, None, None, 5 + n, 1) for n in range(2)
    ]
    return make_ledger(
        spark,
        trade=purchases + split_trades,
        company=[(1, None, None, 11)],
        shareholder=[(5, "Direct_Holder"), (6, "Direct_Holder")],
        stock_price=[(11, 1, 10, "2024-01-02")],
    )


def test_price_adjustment_does_not_materialize_all_movements(spark, monkeypatch):
    with tables_written(monkeypatch) as writes:
        prices_df = split_history.split_adjusted_prices(ledger_with_one_split(spark))
    assert_same_rows(collect_sorted(prices_df, "adjusted_price"), [(5.0,)])
    assert max(table.num_rows for _, table in writes) < 10


def test_split_detection_does_not_materialize_all_movements(spark, monkeypatch):
    with tables_written(monkeypatch) as writes:
        splits_df = split_history.past_splits(ledger_with_one_split(spark))
    assert collect_sorted(splits_df, "stock_id", "factor", "holders") == [(11, 2.0, 2)]
    assert max(table.num_rows for _, table in writes) < 10


def test_split_detection_does_not_materialize_all_opened_positions(spark, monkeypatch):
    round_trips = [
        (1000 + 2 * n + side, 11, datetime(2024, 1, 3 + side, 0, n), 1, 1, 1, *parties)
        for n in range(50)
        for side, parties in enumerate([(100 + n, 5), (5, 100 + n)])
    ]
    ledger = ledger_with_one_split(spark)
    ledger = ledger.with_tables(
        trade=ledger.trade.union(make_df(spark, "trade", round_trips)),
        shareholder=make_df(
            spark, "shareholder", [(n, "Direct_Holder") for n in range(5, 150)]
        ),
    )
    with tables_written(monkeypatch) as writes:
        splits_df = split_history.past_splits(ledger)
    assert collect_sorted(splits_df, "stock_id", "factor", "holders") == [(11, 2.0, 2)]
    assert max(table.num_rows for _, table in writes) < 10


def test_listings_share_bounded_number_of_state_rows(spark, tmp_path):
    days = [datetime(2024, 1, 1) + timedelta(days=n % 20) for n in range(3000)]
    input_dir = write_ledger(
        tmp_path, stock_price=[(n, 1, 5, day) for n, day in enumerate(days)]
    )
    job = StaleQuotes(Ledger.of(spark), str(tmp_path / "out"))
    assert_matches_sql(
        job.backfill(input_dir), stale_quotes_sql.STALE_QUOTES, input_dir
    )
    assert job.query.lastProgress.stateOperators[0].numRowsTotal <= 1024


def test_cycle_detection_prunes_quantities_traded_only_twice(spark, monkeypatch):
    def make_leg(shares: int, step: int) -> tuple:
        time = datetime(2024, 1, 1, 23) + timedelta(days=shares, hours=step)
        return (3 * shares + step, 11, time, shares, 1, 1, (step + 1) % 3, step)

    cycle_legs = [make_leg(shares, step) for shares in range(1, 8) for step in range(3)]
    chain_legs = [
        make_leg(shares, step) for shares in range(8, 300) for step in range(2)
    ]
    with tables_written(monkeypatch) as writes:
        cycles_df = circular_trades(make_ledger(spark, trade=cycle_legs + chain_legs))
    assert collect_sorted(cycles_df, "shares") == [(shares,) for shares in range(1, 8)]
    assert max(table.num_rows for _, table in writes) <= 2 * len(cycle_legs)


def test_settlement_aggregation_uses_bounded_partitions(spark):
    trades = [(n, 11, "2024-01-02", 1, 1, 7, 2 * n, 2 * n + 1) for n in range(2000)]
    ledger = make_ledger(spark, trade=trades, stock_exchange=[(1, "X", "X", 1)])
    with settings(spark, {ROWS_PER_TASK: 100}):
        partition_sizes_df = (
            daily_net_settlement(ledger).groupBy(F.spark_partition_id()).count()
        )
        assert (
            max(num_rows for (num_rows,) in collect_sorted(partition_sizes_df, "count"))
            < 200
        )
