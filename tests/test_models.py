"""Tests that models are accurate on held-out data and free of data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shareledger import Ledger
from shareledger.functions.times import timestamp_ntz_literal
from shareledger.jobs.defaults import FORECAST_MONTH, TRAINING_CUTOFF
from shareledger.models.forecast import volume_forecast
from shareledger.models.inactivity import holder_inactivity_risk
from shareledger.models.recommendations import stock_recommendations
from shareledger.models.segments import holder_segments
from tests.support import (
    assert_same_rows,
    make_ledger,
    collect_rows,
    collect_sorted,
    sql_rows,
)


@pytest.fixture(scope="module")
def ledger_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def ledger(spark, ledger_dir):
    return Ledger.load(spark, ledger_dir)


def with_trades_before(ledger, cutoff):
    return ledger.with_tables(
        trade=ledger.trade.filter(
            F.col("transaction_time") < timestamp_ntz_literal(cutoff)
        )
    )


def area_under_curve(scores, labels) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def test_segments_have_low_within_cluster_variance_and_are_deterministic(ledger):
    segments_pdf = holder_segments(ledger).toPandas().sort_values("shareholder_id")
    log_features = np.log1p(segments_pdf[["purchases", "stocks", "mean_shares"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled_features - scaled_features.groupby(
        segments_pdf.segment
    ).transform("mean")
    assert set(segments_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.3 * (
        scaled_features**2
    ).to_numpy().sum()
    rerun_df = holder_segments(ledger.with_tables(trade=ledger.trade.repartition(3)))
    assert [row[-1] for row in collect_sorted(rerun_df)] == list(segments_pdf.segment)


def test_fewer_distinct_buyers_than_segments(spark):
    ledger = make_ledger(
        spark,
        shareholder=[(n, "Direct_Holder") for n in range(3)],
        trade=[
            (n, 11, "2024-01-01", size, 1, None, n)
            for n, size in enumerate([5, 5, 900])
        ],
    )
    assert collect_sorted(holder_segments(ledger), "shareholder_id", "segment") == [
        (0, 0),
        (1, 0),
        (2, 1),
    ]


def test_all_segments_are_used_when_one_buyer_profile_dominates(spark):
    trade_sizes = [100] * 200 + [1, 2, 101, 102, 50_000]
    ledger = make_ledger(
        spark,
        shareholder=[(n, "Direct_Holder") for n in range(len(trade_sizes))],
        trade=[
            (n, 11, "2024-01-01", size, 1, None, n)
            for n, size in enumerate(trade_sizes)
        ],
    )
    labels = dict(collect_rows(holder_segments(ledger), "mean_shares", "segment"))
    assert set(labels.values()) == set(range(5))


def split_purchases_at_cutoff(ledger_dir: str) -> tuple[dict, dict]:
    """Return the stocks each direct holder bought before, and on or after, the training cutoff."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for holder_id, stock_id, trade_date in sql_rows(
        """SELECT buyer_id, stock_id, transaction_time::DATE FROM trade
        JOIN direct_holder ON direct_holder_id = buyer_id
        WHERE stock_ex_id IS NOT NULL AND shares > 0""",
        ledger_dir,
    ):
        (train if trade_date < TRAINING_CUTOFF else holdout)[holder_id].add(stock_id)
    return train, holdout


def assert_well_formed(recommendations: list[tuple], train: dict) -> None:
    all_stocks = set().union(*train.values())
    by_holder = defaultdict(list)
    for holder_id, *recommendation in recommendations:
        by_holder[holder_id].append(recommendation)
    assert set(by_holder) <= set(train)
    for holder_id, purchased in train.items():
        ranks, recommended, scores = (
            map(list, zip(*by_holder[holder_id]))
            if by_holder[holder_id]
            else ([], [], [])
        )
        assert ranks == list(range(1, min(10, len(all_stocks - purchased)) + 1))
        assert (
            len(set(recommended)) == len(recommended)
            and set(recommended) <= all_stocks - purchased
        )
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline(ledger, ledger_dir):
    recommendations = collect_sorted(stock_recommendations(ledger, TRAINING_CUTOFF))
    train, holdout = split_purchases_at_cutoff(ledger_dir)
    assert_well_formed(recommendations, train)

    buyer_counts = Counter(
        stock_id for stock_ids in train.values() for stock_id in stock_ids
    )
    popular_stocks = sorted(
        buyer_counts, key=lambda stock_id: (-buyer_counts[stock_id], stock_id)
    )
    baseline_hits = sum(
        len(holdout[h] & set([s for s in popular_stocks if s not in train[h]][:10]))
        for h in train
    )
    assert (
        sum(
            stock_id in holdout[holder_id]
            for holder_id, _, stock_id, _ in recommendations
        )
        >= 1.5 * baseline_hits
    )
    train_only_df = stock_recommendations(
        with_trades_before(ledger, TRAINING_CUTOFF), TRAINING_CUTOFF
    )
    assert collect_sorted(train_only_df) == recommendations


@pytest.mark.usefixtures("tiny_segments")
def test_top_k_recommendations_match_top_of_full_ranking(spark, data_dir):
    ledger = Ledger.load(spark, data_dir / "sf0.001")
    top_k, full_ranking = (
        collect_sorted(stock_recommendations(ledger, TRAINING_CUTOFF, k))
        for k in (2, 100)
    )
    assert top_k == [row for row in full_ranking if row[1] <= 2]


def test_forecast_beats_naive_baseline(ledger):
    result_df = volume_forecast(ledger, FORECAST_MONTH)
    log_pdf = np.log1p(result_df.toPandas().astype(float))
    errors = log_pdf[["forecast_volume", "previous_volume"]].sub(
        log_pdf.actual_volume, axis=0
    )
    model_rmsle, naive_rmsle = np.sqrt((errors**2).mean())
    assert model_rmsle <= 0.9 * naive_rmsle
    train_only_df = volume_forecast(
        with_trades_before(ledger, FORECAST_MONTH), FORECAST_MONTH
    )
    assert_same_rows(
        collect_rows(train_only_df.drop("actual_volume")),
        collect_rows(result_df.drop("actual_volume")),
    )


def test_forecast_learns_from_small_and_old_training_set(spark):
    def forecast(growth):
        old_trades = [(n, 12, f"2022-{n:02}-01", growth**n, 1) for n in range(1, 13)]
        ledger = make_ledger(spark, trade=[(0, 11, "2024-04-01", 100, 1), *old_trades])
        forecasts_df = volume_forecast(ledger, FORECAST_MONTH)
        return forecasts_df.filter("stock_id = 11").first().forecast_volume

    flat_forecast = forecast(1)
    growth_forecast = forecast(3)
    assert flat_forecast != growth_forecast and [
        flat_forecast,
        growth_forecast,
    ] == pytest.approx([100, 100], rel=0.1)


def test_oldest_purchase_in_long_history_contributes_to_recommendations(spark):
    purchases = {1: [100, *range(1, 9)]} | {
        holder_id: [100, 200] for holder_id in range(2, 12)
    }
    purchases |= {holder_id: [300] for holder_id in range(12, 60)}
    ledger = make_ledger(
        spark,
        direct_holder=[(holder_id,) for holder_id in purchases],
        trade=[
            (0, stock_id, f"2024-01-{day:02}", 1, 1, None, holder_id)
            for holder_id, stock_ids in purchases.items()
            for day, stock_id in enumerate(stock_ids, 1)
        ],
    )
    recommendations_df = stock_recommendations(ledger, TRAINING_CUTOFF).filter(
        "direct_holder_id = 1"
    )
    assert collect_sorted(recommendations_df, "pick_rank", "stock_id") == [
        (1, 200),
        (2, 300),
    ]


def test_inactivity_risk_meets_auc_threshold_and_is_calibrated(ledger):
    result_df = holder_inactivity_risk(ledger, TRAINING_CUTOFF)
    result_pdf = result_df.toPandas()
    assert area_under_curve(result_pdf.risk, result_pdf.went_inactive) >= 0.82
    assert result_pdf.risk.mean() == pytest.approx(
        result_pdf.went_inactive.mean(), abs=0.08
    )
    train_only_df = holder_inactivity_risk(
        with_trades_before(ledger, TRAINING_CUTOFF), TRAINING_CUTOFF
    )
    assert_same_rows(
        collect_rows(train_only_df.drop("went_inactive")),
        collect_rows(result_df.drop("went_inactive")),
    )
