"""Check that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shareledger import Ledger
from shareledger.jobs import publishing, reports
from shareledger.plans import audits, sketches
from shareledger.sources.schemas import conform_to_schema
from tests.support import make_ledger, collect_rows, collect_sorted, sql_rows


@pytest.fixture(params=["sf0.01", "awkward"])
def ledger_dir(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / request.param)


def test_active_traders(spark, ledger_dir):
    exact = sql_rows(
        """SELECT stock_ex_id, date_trunc('month', transaction_time)::DATE AS month,
                  count(DISTINCT holder)
        FROM (SELECT *, unnest([buyer_id, seller_id]) AS holder FROM trade)
        WHERE stock_ex_id IS NOT NULL AND holder IS NOT NULL
        GROUP BY ROLLUP (stock_ex_id, month)""",
        ledger_dir,
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(publishing.approx_active_traders(spark, ledger_dir))
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05, abs=2
    )


def test_shared_traders_are_exact_at_low_cardinality(spark, ledger_dir):
    query = """WITH traders AS (
          SELECT stock_ex_id AS id, list(DISTINCT holder) AS holders
          FROM (SELECT *, unnest([buyer_id, seller_id]) AS holder FROM trade)
          SEMI JOIN stock_exchange USING (stock_ex_id) WHERE holder IS NOT NULL GROUP BY 1)
        SELECT a.id, b.id AS other, len(list_intersect(a.holders, b.holders)) AS shared,
               len(a.holders) + len(b.holders) - shared AS combined
        FROM traders a JOIN traders b ON a.id < b.id WHERE shared > 0 ORDER BY ALL"""
    exact = sql_rows(query, ledger_dir)
    assert (
        exact
        and collect_sorted(reports.approx_shared_traders(spark, ledger_dir)) == exact
    )


def test_shared_traders_above_sketch_capacity(spark, example):
    columns = ["1 + id div 300000 AS stock_ex_id", "id % 500000 AS buyer_id"]
    trades_df = conform_to_schema("trade", spark.range(600_000).selectExpr(*columns))
    (pair,) = collect_rows(
        sketches.approx_shared_traders(example.with_tables(trade=trades_df))
    )
    assert pair[:2] == (1, 2) and pair[2:] == pytest.approx(
        (100_000, 500_000), rel=0.05
    )


def test_trade_size_quantiles(spark, ledger_dir):
    query = """SELECT stock_id, list(shares ORDER BY shares) FROM trade
        WHERE stock_ex_id IS NOT NULL AND shares > 0 GROUP BY stock_id"""
    exact = dict(sql_rows(query, ledger_dir))
    for stock, trade_count, block_count, *quantiles in collect_rows(
        reports.approx_trade_size_quantiles(spark, ledger_dir)
    ):
        sizes = exact.pop(stock)
        assert (trade_count, block_count) == (
            len(sizes),
            sum(size > 50_000 for size in sizes),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in sizes
            assert bisect_left(sizes, value) / trade_count <= probability + 0.005
            assert bisect_right(sizes, value) / trade_count >= probability - 0.005
    assert not exact


def test_quantiles_preserve_trade_sizes_beyond_double_precision(spark):
    size = D("99999999999999.9999")
    ledger = make_ledger(spark, trade=[(1, 11, "2024-01-01", size, 1)])
    assert collect_rows(sketches.approx_trade_size_quantiles(ledger)) == [
        (11, 1, 1, size, size, size)
    ]


def test_frequent_buyers_above_sketch_capacity(spark):
    # Of 300,000 trades, buyer -1 has a third, buyer -2 has 0.2% and buyer -3 just under 0.1%.
    n = F.col("id")
    buyer = (
        F.when(n % 500 == 1, -2)
        .when(n % 1010 == 2, -3)
        .when(n % 3 == 0, -1)
        .otherwise(n)
    )
    trades_df = spark.range(300_000).select(
        F.lit(1).alias("stock_ex_id"), buyer.alias("buyer_id")
    )
    exact = dict(
        collect_rows(trades_df.filter("buyer_id < 0").groupBy("buyer_id").count())
    )
    estimates = collect_sorted(
        sketches.approx_frequent_buyers(
            Ledger.of(spark, trade=conform_to_schema("trade", trades_df))
        )
    )
    assert estimates == [
        (1, buyer, pytest.approx(exact[buyer], abs=300), 300_000) for buyer in (-2, -1)
    ]


def test_frequent_buyers_per_exchange(spark, ledger_dir):
    exact = sql_rows(
        """SELECT stock_ex_id, buyer_id, count(*),
                  (sum(count(*)) OVER (PARTITION BY stock_ex_id))::INT
        FROM trade WHERE stock_ex_id IS NOT NULL AND buyer_id IS NOT NULL GROUP BY 1, 2""",
        ledger_dir,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(reports.approx_frequent_buyers(spark, ledger_dir))
    }
    for exchange, buyer, trade_count, total_trades in exact:
        if estimate := estimates.pop((exchange, buyer), None):
            assert trade_count >= 0.001 * total_trades
            assert estimate == (
                pytest.approx(trade_count, abs=0.001 * total_trades),
                total_trades,
            )
        else:
            assert trade_count < 0.002 * total_trades
    assert not estimates


def test_audit_sample_covers_all_strata_and_is_unbiased_and_deterministic(
    spark, data_dir
):
    ledger_dir = str(data_dir / "sf0.01")
    ledger = Ledger.load(spark, ledger_dir)
    sample = collect_sorted(audits.trade_audit_sample(ledger))
    repartitioned = ledger.with_tables(trade=ledger.trade.repartition(5))
    assert collect_sorted(audits.trade_audit_sample(repartitioned)) == sample

    strata = sql_rows(
        """SELECT stock_ex_id, date_trunc('month', transaction_time)::DATE,
                  count(*), median(trade_id)
        FROM trade GROUP BY ALL""",
        ledger_dir,
    )
    sample_counts = Counter(
        (exchange, month, size, weight)
        for _, exchange, month, _, size, weight in sample
    )
    assert sample_counts == {
        (*s[:3], s[2] / min(s[2], 25)): min(s[2], 25) for s in strata
    }
    median_ids = {stratum[:2]: stratum[3] for stratum in strata}
    below_median = [row[0] < median_ids[row[1:3]] for row in sample if row[4] > 100]
    assert sum(below_median) / len(below_median) == pytest.approx(0.5, abs=0.04)
