"""Recommend stocks to direct holders using item-based collaborative filtering.

Buyers of one stock tend to buy certain others before or after it. The model learns item-to-item
similarities from all purchase sequences, giving less weight to purchases that are further apart.
A stock's score for a holder is its highest recency-weighted similarity to any stock the holder
bought, with a small recent-popularity score as the fallback.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.functions.times import timestamp_ntz_literal
from shareledger.operators.joins import join_summary, union_all
from shareledger.operators.ordered import store_and_run, total
from shareledger.plans.selections import market_trades
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize

# A purchase is weighted by recency_rank ** -_RECENCY_DECAY, where the latest purchase has rank 1.
_RECENCY_DECAY = 0.5
# Added to a stock's total co-purchase count to shrink similarities based on few observations.
_SHRINKAGE = 20
_POPULARITY_DECAY_SECONDS = 90 * 24 * 3600
_POPULARITY_WEIGHT = 0.02
# Buyer weights are summed as fixed-point integers, so rankings don't depend on row order.
_VOTE_SCALE = 10**6

_PERSON_KEY = "direct_holder_id"


def stock_recommendations(
    ledger: Ledger, learn_before: date, picks: int = 10
) -> DataFrame:
    """Return each holder's top `picks` stocks among those only others bought before the cutoff.

    The top-k result is exact, although few candidates are scored. For a holder with n stocks, the
    first n + `picks` entries of any ranking contain `picks` new ones. The rankings by popularity
    and by similarity to the latest purchase therefore set a score threshold, which is used to prune
    the candidates from earlier purchases.
    """
    purchases_df = _first_purchases(ledger, learn_before)
    popularity_df = _rank_by_popularity(purchases_df)
    similarity_df = _co_purchase_scores(purchases_df, popularity_df)
    recency_rank = F.col("turn")
    score = F.col("score")
    seed_stocks_df = purchases_df.select(
        _PERSON_KEY, "turn", F.col("stock_id").alias("from_id")
    )

    ranks = F.when(
        recency_rank == 1, F.sequence(recency_rank, recency_rank + picks)
    ).otherwise(F.array(recency_rank + picks))
    ranks_df = purchases_df.select(_PERSON_KEY, F.explode(ranks).alias("place"))
    latest_candidates_df = ranks_df.join(
        seed_stocks_df.filter(recency_rank == 1), _PERSON_KEY
    ).join(similarity_df, ["from_id", "place"])
    initial_top_df = materialize(
        _select_top_candidates(
            [latest_candidates_df, ranks_df.join(popularity_df, "place")],
            purchases_df,
            picks,
        )
    )

    thresholds_df = initial_top_df.filter(F.col("pick_rank") == 1).select(
        _PERSON_KEY, "bar"
    )
    recency_weight = F.pow(recency_rank, -_RECENCY_DECAY)
    score_buckets = F.sequence(F.lit(0), _log2_bucket(F.col("bar") / recency_weight))
    earlier_candidates_df = (
        seed_stocks_df.filter(recency_rank > 1)
        .join(thresholds_df, _PERSON_KEY)
        .withColumn("octave", F.explode(score_buckets))
        .join(
            similarity_df.withColumn("octave", _log2_bucket(score)),
            ["from_id", "octave"],
        )
        .withColumn("score", score * recency_weight)
        .filter(score >= F.col("bar"))
    )
    return _select_top_candidates(
        [initial_top_df, earlier_candidates_df], purchases_df, picks
    ).drop("bar")


def _log2_bucket(score: Column) -> Column:
    """Return the bucket index floor(-log2(score)), clamped to a minimum of 0."""
    return F.greatest(F.floor(-F.log2(score)), F.lit(0)).cast("int")


def _select_top_candidates(
    candidate_dfs: list[DataFrame], purchases_df: DataFrame, top_k: int
) -> DataFrame:
    """Return each holder's `top_k` unpurchased candidates, with their minimum score as `bar`."""
    scored_dfs = [df.select(_PERSON_KEY, "stock_id", "score") for df in candidate_dfs]
    owned_df = purchases_df.select(_PERSON_KEY, "stock_id", F.lit(True).alias("owned"))
    holder_window = Window.partitionBy(_PERSON_KEY)
    return (
        union_all([*scored_dfs, owned_df])
        .groupBy(_PERSON_KEY, "stock_id")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter(F.col("owned").isNull())
        .withColumn(
            "pick_rank",
            F.row_number().over(holder_window.orderBy(F.desc("score"), "stock_id")),
        )
        .filter(F.col("pick_rank") <= top_k)
        .select(
            _PERSON_KEY,
            "pick_rank",
            "stock_id",
            "score",
            F.min("score").over(holder_window).alias("bar"),
        )
    )


def _rank_within_group(
    df: DataFrame, partition_by: list[str], rank_column: str
) -> DataFrame:
    """Assign row numbers within each group, ordered by ascending `sort_key`, then `stock_id`."""
    ranked_df = store_and_run(
        df, partition_by, ["sort_key", "stock_id"], **{rank_column: total(F.lit(1))}
    )
    return materialize(ranked_df.drop("sort_key"))


def _first_purchases(ledger: Ledger, learn_before: date) -> DataFrame:
    """Return each holder's first purchase per stock, with its `age` and recency rank (`turn`)."""
    cutoff = timestamp_ntz_literal(learn_before)
    purchases_df = (
        market_trades(ledger.trade)
        .filter(F.col("transaction_time") < cutoff)
        .groupBy(F.col("buyer_id").alias(_PERSON_KEY), "stock_id")
        .agg((cutoff - F.min("transaction_time")).cast("long").alias("age"))
        .join(ledger.direct_holder, _PERSON_KEY, "left_semi")
    )
    return _rank_within_group(
        purchases_df.withColumn("sort_key", F.col("age")), [_PERSON_KEY], "turn"
    )


def _rank_by_popularity(purchases_df: DataFrame) -> DataFrame:
    """Rank stocks by time-decayed count of new buyers (`place`), with a reciprocal-rank `score`."""
    buyer_weight = (
        F.exp(-F.col("age") / _POPULARITY_DECAY_SECONDS) * _VOTE_SCALE
    ).cast("long")
    popularity_df = purchases_df.groupBy("stock_id").agg(
        (-F.sum(buyer_weight)).alias("sort_key")
    )
    return _rank_within_group(popularity_df, [], "place").withColumn(
        "score", _POPULARITY_WEIGHT / F.col("place")
    )


def _co_purchase_scores(purchases_df: DataFrame, popularity_df: DataFrame) -> DataFrame:
    """Return the similarity `score` and rank (`place`) of each stock co-purchased with `from_id`.

    Two purchases d positions apart should have a weight of about 1/d. To avoid generating all
    pairs, each purchase is paired with one later purchase by the same holder from each distance
    range (1, 2-3, 4-7, ...), sampled by hash.
    """
    recency_rank = F.col("turn")
    min_distance = F.expr("shiftleft(1L, doublings)")
    distance = min_distance + F.pmod(
        F.xxhash64(_PERSON_KEY, recency_rank, "doublings"), min_distance
    )
    sampled_pairs_df = (
        purchases_df.filter(recency_rank > 1)
        .withColumn(
            "doublings",
            F.explode(F.sequence(F.lit(0), F.length(F.bin(recency_rank - 1)) - 1)),
        )
        .select(
            _PERSON_KEY,
            F.col("stock_id").alias("earlier"),
            (recency_rank - distance).alias("turn"),
        )
    )
    pair_counts_df = materialize(
        sampled_pairs_df.join(purchases_df, [_PERSON_KEY, "turn"])
        .selectExpr(
            "stack(2, stock_id, earlier, earlier, stock_id) AS (from_id, stock_id)"
        )
        .groupBy("from_id", "stock_id")
        .count()
    )
    totals_df = pair_counts_df.groupBy("from_id").agg(
        F.sum("count").alias("neighbours")
    )
    score = F.col("count") / (F.col("neighbours") + _SHRINKAGE) + F.col("score")
    scored_df = (
        join_summary(pair_counts_df, totals_df, "from_id")
        .join(popularity_df, "stock_id")
        .select("from_id", "stock_id", score.alias("score"), (-score).alias("sort_key"))
    )
    return _rank_within_group(scored_df, ["from_id"], "place")
