"""Forecast next month's share volume per stock."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.functions.decimals import SHARE_TOTAL, zero_if_null
from shareledger.functions.times import day_of
from shareledger.plans.selections import market_trades
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize

# Sample weights decay exponentially with age, at this half-life.
_HALF_LIFE_MONTHS = 4
# Shrinks forecasts toward the last quarter's average. It is fixed, so more data weakens its effect.
_L2_PENALTY = 100.0


def volume_forecast(ledger: Ledger, month: date) -> DataFrame:
    """Forecast each stock's on-exchange volume in `month`, alongside previous and actual volumes.

    A single ridge regression, trained on all stocks and all earlier months, predicts the deviation
    of log volume from its trailing three-month average. No data from `month` onward leaks into the
    forecast.
    """
    examples_df = materialize(_build_examples(ledger, month))
    baseline = F.col("log_quarter")
    features = [
        F.lit(1.0),
        *[
            F.col(name) - baseline
            for name in ("log_month", "log_year", "log_year_mean")
        ],
        F.col("log_month_trades") - F.col("log_year_trades"),
        F.col("log_year_trades"),
    ]
    coefficients = _fit_ridge(
        examples_df.filter(F.col("offset") < 0),
        features,
        label=F.log1p("actual_volume") - baseline,
        weight=F.pow(2, F.col("offset") / _HALF_LIFE_MONTHS),
    )
    log_forecast = sum(
        (feature * coef for feature, coef in zip(features, coefficients)), baseline
    )
    # No share total reaches e^60, so the cap only keeps extrapolated values finite.
    forecast = F.expm1(F.least(F.greatest(log_forecast, F.lit(0.0)), F.lit(60.0)))
    return examples_df.filter(F.col("offset") == 0).select(
        "stock_id",
        "previous_volume",
        forecast.alias("forecast_volume"),
        "actual_volume",
    )


def _fit_ridge(
    df: DataFrame, features: list[Column], label: Column, weight: Column
) -> list[float]:
    """Solve the weighted ridge normal equations, aggregating their sums in a single Spark pass."""
    sums = [
        zero_if_null(F.sum(weight * a * b))
        for a in features
        for b in (*features, label)
    ]
    moments = np.array(df.agg(F.array(*sums)).first()[0]).reshape(len(features), -1)
    coefficients = np.linalg.solve(
        moments[:, :-1] + _L2_PENALTY * np.eye(len(features)), moments[:, -1]
    )
    # Round for reproducibility: the last digits depend on floating-point summation order.
    return coefficients.round(6).tolist()


def _build_examples(ledger: Ledger, month: date) -> DataFrame:
    """Build volume labels and lag features per stock and month, excluding each stock's first month.

    Months are identified by their `offset` from `month`.
    """
    day = day_of("transaction_time")
    offset = (F.year(day) - month.year) * 12 + F.month(day) - month.month
    monthly_df = (
        market_trades(ledger.trade)
        .filter(offset <= 0)
        .groupBy("stock_id", offset.alias("traded"))
        .agg(F.sum("shares").alias("volume"), F.count("*").alias("trades"))
    )
    # Fill the gap after each traded month, so a window partition has one row per calendar month.
    stock_window = Window.partitionBy("stock_id")
    next_traded = F.lead("traded", default=1).over(stock_window.orderBy("traded"))
    calendar_df = monthly_df.withColumn("until", next_traded - 1).withColumn(
        "offset", F.explode(F.sequence("traded", "until"))
    )
    volume, trade_count = (
        F.when(F.col("offset") == F.col("traded"), F.col(name)).otherwise(0)
        for name in ("volume", "trades")
    )
    month_window = stock_window.orderBy("offset")

    def trailing_mean(value: Column, months: int) -> Column:
        return F.avg(value.cast("double")).over(month_window.rowsBetween(-months, -1))

    return calendar_df.select(
        "stock_id",
        "offset",
        volume.cast(SHARE_TOTAL).alias("actual_volume"),
        F.lag(volume).over(month_window).cast(SHARE_TOTAL).alias("previous_volume"),
        trailing_mean(F.log1p(volume), 1).alias("log_month"),
        trailing_mean(F.log1p(volume), 3).alias("log_quarter"),
        trailing_mean(F.log1p(volume), 12).alias("log_year"),
        F.log1p(trailing_mean(volume, 12)).alias("log_year_mean"),
        F.log1p(trailing_mean(trade_count, 1)).alias("log_month_trades"),
        F.log1p(trailing_mean(trade_count, 12)).alias("log_year_trades"),
    ).dropna(subset=["previous_volume"])
