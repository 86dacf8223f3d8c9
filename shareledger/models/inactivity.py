"""Churn model that predicts which direct holders will stop trading."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.functions.times import day_of
from shareledger.models.linear import linear_score
from shareledger.plans.positions import movements
from shareledger.plans.selections import on_exchange_trades
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize_with_metrics

# Lookback windows for the trade count features, in days before the cutoff.
LOOKBACK_DAYS = (30, 90, 180, 330)


def holder_inactivity_risk(ledger: Ledger, cutoff: date, months: int = 3) -> DataFrame:
    """Predict each direct holder's `risk` of no on-exchange trades in the `months` from `cutoff`.

    A logistic regression is trained at a cutoff `months` earlier, so its labels are known by
    `cutoff`. Later trades only populate `went_inactive`, the label for evaluating the predictions.
    """
    is_training = F.col("is_past")
    is_inactive = F.col("went_inactive")
    examples_df, counts = materialize_with_metrics(
        _build_examples(ledger, cutoff, months),
        past=F.count_if(is_training),
        inactive=F.count_if(is_training & is_inactive),
    )
    examples_df = examples_df.withColumns(
        {
            "features": array_to_vector(F.col("history")),
            "label": is_inactive.cast("double"),
        }
    )
    if 0 < counts["inactive"] < counts["past"]:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
            examples_df.filter(is_training)
        )
        risk = 1 / (1 + F.exp(-linear_score(model, F.col("history"))))
    else:
        risk = F.lit((counts["inactive"] + 1) / (counts["past"] + 2))
    return examples_df.filter(~is_training).select(
        "direct_holder_id", "past_trades", risk.alias("risk"), "went_inactive"
    )


def _build_examples(ledger: Ledger, cutoff: date, months: int) -> DataFrame:
    """Build each holder's `history` features and label at the training and prediction cutoffs."""
    activity_df = (
        movements(on_exchange_trades(ledger.trade))
        .select(
            F.col("shareholder_id").alias("direct_holder_id"),
            day_of("transaction_time").alias("day"),
        )
        .withColumn("is_past", F.explode(F.array(F.lit(True), F.lit(False))))
    )
    label_start = F.add_months(
        F.lit(cutoff), F.when(F.col("is_past"), -months).otherwise(0)
    )
    label_end = F.add_months(
        F.lit(cutoff), F.when(F.col("is_past"), 0).otherwise(months)
    )
    age_days = F.date_diff(label_start, "day")
    trade_counts = [
        F.count_if(age_days.between(1, lookback)) for lookback in LOOKBACK_DAYS
    ]
    features = [F.min(F.when(age_days > 0, age_days)), *trade_counts]
    return (
        activity_df.filter(F.col("day") < label_end)
        .groupBy("direct_holder_id", "is_past")
        .agg(
            F.count_if(age_days > 0).alias("past_trades"),
            F.array(*map(F.log1p, features)).alias("history"),
            (F.count_if(age_days <= 0) == 0).alias("went_inactive"),
        )
        .filter(F.col("past_trades") > 0)
        .join(ledger.direct_holder, "direct_holder_id", "left_semi")
    )
