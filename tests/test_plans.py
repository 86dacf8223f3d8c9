"""Tests for physical plan properties whose performance impact only shows on a large ledger."""

import re
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger import Ledger
from shareledger.jobs import reports
from shareledger.operators.joins import join_summary
from shareledger.operators.ordered import MIN_SEGMENT_ROWS, running, total
from shareledger.operators.similarity import find_candidate_pairs
from shareledger.plans.control import look_through_ownership
from shareledger.plans.market import trades_at_quoted_price
from shareledger.sources.schemas import SCHEMAS
from shareledger.streaming.intake import TradeIngest
from tests.ledgers import WORKED_EXAMPLE
from tests.support import (
    make_df,
    make_ledger,
    collect_sorted,
    settings,
    tables_written,
    write_files,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="module")
def ledger_dir(data_dir):
    return str(data_dir / "sf0.001")


def executed_plan(df: DataFrame) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "report",
    [
        reports.current_positions,
        reports.direct_holder_ownership,
        reports.company_cross_holdings,
        reports.share_register_as_of,
        reports.top_stock_per_exchange,
        reports.portfolio_valuation,
    ],
)
def test_report_scans_trades_once_without_forced_broadcast(spark, ledger_dir, report):
    with settings(spark, NO_BROADCAST):
        plan = executed_plan(report(spark, ledger_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bshares#", plan)) == 1
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_block_trades_use_predicate_pushdown_and_column_pruning(spark, ledger_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = executed_plan(reports.block_trades(spark, ledger_dir))
    assert "GreaterThan(shares,50000.0000)" in plan and "buyer_id" not in plan


def test_stock_stats_semi_joins_issuers_before_aggregating_trades(spark, ledger_dir):
    plan = executed_plan(reports.stock_stats(spark, ledger_dir))
    assert plan.index("partial_sum") < plan.index("LeftSemi") < plan.index("Generate")


def test_audit_sample_applies_window_group_limit_before_shuffle(spark, ledger_dir):
    plan = executed_plan(reports.trade_audit_sample(spark, ledger_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_view_sorts_are_eliminated_when_joined(spark, ledger_dir):
    assert "rangepartitioning" not in executed_plan(
        reports.named_views(spark, ledger_dir)
    )


def make_skewed_df(spark) -> DataFrame:
    key_col = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(0, 200_000, numPartitions=8).withColumn("key", key_col)


def test_join_summary_uses_skew_join_for_hot_key(spark):
    skewed_df = make_skewed_df(spark)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | skew_join_conf):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert "skew=true" in executed_plan(
            joined_df.agg(F.max(F.col("id") + F.col("count")))
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_total_spreads_skewed_group_across_partitions(spark, keys):
    conf = {
        MIN_SEGMENT_ROWS: 1000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf):
        totals_df = running(
            make_skewed_df(spark), keys, ["id"], so_far=total(F.col("id"))
        )
        partition_counts_df = totals_df.groupBy(F.spark_partition_id()).agg(
            F.count("so_far").alias("rows")
        )
        assert partition_counts_df.agg(F.max("rows")).first()[0] < 200_000 / 3


def test_aqe_stays_enabled_in_stateless_stream(spark, tmp_path):
    aqe_settings = []

    class AqeRecordingIngest(TradeIngest):
        def commit(self, batch, name):
            aqe_settings.append(
                batch.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

    write_files(tmp_path / "in", "trade", WORKED_EXAMPLE["trade"])
    stream_df = spark.readStream.schema(SCHEMAS["trade"]).parquet(str(tmp_path / "in"))
    AqeRecordingIngest(Ledger.of(spark), str(tmp_path / "out")).catch_up(stream_df)
    assert aqe_settings == ["true"]


@pytest.mark.usefixtures("tiny_segments")
def test_threshold_crossings_evaluate_stock_window_once(spark, ledger_dir, monkeypatch):
    with tables_written(monkeypatch) as writes:
        crossings_df = reports.stake_threshold_crossings(spark, ledger_dir)
    assert sum("Window" in plan for plan, _ in writes) == 1
    assert not any("trade.parquet" in path for path in crossings_df.inputFiles())


def test_quoted_price_lookup_uses_single_join_and_no_window(spark):
    times = [datetime(2024, 1, 1) + timedelta(minutes=n) for n in range(3000)]
    ledger = make_ledger(
        spark,
        trade=[(n, 11, time, 1, 1, n) for n, time in enumerate(times)],
        stock_price=[(11, 1, n, time) for n, time in enumerate(times)],
    )
    quoted_df = trades_at_quoted_price(ledger)
    plan = executed_plan(quoted_df)
    assert len(re.findall(r"\wJoin ", plan)) == 1 and "Window" not in plan
    assert collect_sorted(quoted_df, "trade_id", "quoted_price") == [
        (n, n) for n in range(3000)
    ]


def test_candidate_pairs_are_pruned_when_few_owners_hold_many_stocks(spark):
    rng, n_stocks = Random(0), 600
    members = [
        (n, owner, 8) for n in range(n_stocks) for owner in rng.sample(range(60), 8)
    ]
    candidates_df = find_candidate_pairs(
        make_df(spark, "set_id int, member int, size int", members), 50, 0.001
    )
    # About 70% of all stock pairs share at least one owner.
    assert candidates_df.count() < 0.04 * n_stocks * (n_stocks - 1) / 2


def test_look_through_ownership_prunes_small_stakes_before_hub_fan_out(
    spark, monkeypatch
):
    hub = 1
    subsidiaries = range(100, 400)
    direct_holders = range(1000, 1020)
    stakes = [(hub, company) for company in subsidiaries]
    stakes += [
        stake
        for holder in direct_holders
        for stake in ((holder, holder + 50), (holder + 50, hub))
    ]
    ledger = make_ledger(
        spark,
        direct_holder=[(holder,) for holder in direct_holders],
        company=[
            (company, None, None, company)
            for company in {company for _, company in stakes}
        ],
        trade=[
            (0, company, "2024-01-01", 10, None, None, holder, company)
            for holder, company in stakes
        ],
    )
    with tables_written(monkeypatch) as writes:
        ownership_rows = collect_sorted(look_through_ownership(ledger))
    assert ownership_rows == [
        (holder, holder + 50, 1.0, 1.0) for holder in direct_holders
    ]
    holder_tables = [
        table for _, table in writes if "direct_holder_id" in table.column_names
    ]
    assert max(table.num_rows for table in holder_tables) <= 2 * len(direct_holders)
