"""Detect past stock splits, which the ledger records only as trades, and adjust prices for them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.functions.decimals import zero_if_null
from shareledger.operators.intervals import join_version_as_of
from shareledger.operators.joins import join_summary, union_all
from shareledger.operators.ordered import (
    Segments,
    run_in_place,
    running,
    store_and_run,
    total,
)
from shareledger.operators.spread import repartition_by_row_count
from shareledger.plans.accounts import holder_statements
from shareledger.plans.positions import issuers, movements
from shareledger.plans.selections import TRADE_ORDER
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize, materialize_with_count

_STOCK_TIME_KEY = ["stock_id", "transaction_time"]
# Late bookings distort some balances, so a majority of at least this many holders is also accepted.
_MIN_SPLIT_HOLDERS = 3
# Above this many register anomalies, use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_ENTRIES = 2_000_000


def past_splits(ledger: Ledger) -> DataFrame:
    """Detect splits and reverse splits in the trades, each with its `split_time` and `factor`.

    A split appears as unpriced, off-exchange trades in one stock at one timestamp, each between a
    holder and the issuer. To distinguish it from a batch of new issuances, more than half of those
    trades must scale their holder's balance by the same factor, to four decimal places, and must
    cover either every registered holder with a position or at least `_MIN_SPLIT_HOLDERS` holders.
    An additional issuance to a sole holder looks identical, so that case is flagged `doubtful`.
    `as_written` flags a split that the legacy system booked against the stock ID.
    """
    candidates = materialize(_trades_with_issuer(ledger))
    candidate_counts = candidates.groupBy(*_STOCK_TIME_KEY).count()

    balance_after = F.col("balance").cast("double")
    balance_before = (F.col("balance") - F.col("share_change")).cast("double")
    holder_count = F.col("holders")
    return (
        _adjustments(ledger)
        .withColumn(
            "ratio", F.round(F.try_divide(balance_after, balance_before) * 10_000)
        )
        .filter((F.col("ratio") > 0) & (F.col("share_change") != 0))
        .join(candidates.drop(*_STOCK_TIME_KEY), ["trade_id", "shareholder_id"])
        .groupBy(*_STOCK_TIME_KEY, "positions", "ratio")
        .agg(
            (F.sum(F.abs(balance_after)) / F.sum(F.abs(balance_before))).alias(
                "factor"
            ),
            F.count("*").alias("holders"),
            F.count_if("registered").alias("registered"),
            F.bool_or("as_written").alias("as_written"),
        )
        .join(candidate_counts, _STOCK_TIME_KEY)
        .filter(2 * holder_count > F.col("count"))
        .filter(
            (F.col("registered") >= F.col("positions"))
            | (holder_count >= _MIN_SPLIT_HOLDERS)
        )
        .select(
            *_STOCK_TIME_KEY,
            "factor",
            "holders",
            "as_written",
            (holder_count == 1).alias("doubtful"),
        )
        .withColumnRenamed("transaction_time", "split_time")
    )


def _is_unpriced_off_exchange() -> Column:
    return F.col("stock_ex_id").isNull() & F.col("price_total").isNull()


def _position_count_delta() -> Column:
    """Return 1 if a statement line opens a position, -1 if it closes one, and 0 otherwise."""
    balance = F.col("balance")
    return (balance != 0).cast("int") - (balance != F.col("share_change")).cast("int")


def _adjustments(ledger: Ledger) -> DataFrame:
    """Return unpriced, non-issuer statement lines that neither open nor close a position.

    `registered` flags whether the holder is registered, and `positions` counts the registered
    holders with a position in the stock just before the line's timestamp. If a stock fits in one
    task, its trades are shuffled once and both balances and position counts are computed in that
    partition. Skewed stocks are processed in segments.
    """
    trades = ledger.trade.withColumn("unpriced", _is_unpriced_off_exchange())
    trade_count = trades.count()
    segments = Segments(trades, ["stock_id"], TRADE_ORDER, trade_count)
    companies, anomalies = issuers(ledger), _register_anomalies(ledger)
    skewed_results = []
    if segments.any_cut:
        trades, skewed_trades = segments.whole_and_cut(trades)
        companies, skewed_companies = segments.whole_and_cut(companies)
        lines = holder_statements(
            ledger.with_tables(trade=skewed_trades), F.col("unpriced")
        )
        relevant_lines = _filter_relevant_lines(
            lines, F.broadcast(_issuer_ids(skewed_companies)), anomalies
        )
        skewed_results.append(_with_prior_position_count(relevant_lines, store_and_run))
    trades, companies = (
        repartition_by_row_count(df, 2 * trade_count, "stock_id")
        for df in (trades, companies)
    )
    lines = holder_statements(
        ledger.with_tables(trade=trades), F.col("unpriced"), in_place=True
    )
    relevant_lines = _filter_relevant_lines(
        lines, _issuer_ids(companies).hint("shuffle_hash"), anomalies
    )
    return union_all(
        [*skewed_results, _with_prior_position_count(relevant_lines, run_in_place)]
    )


def _issuer_ids(companies: DataFrame) -> DataFrame:
    return companies.groupBy("stock_id").agg(
        F.collect_set("issuer_id").alias("issuer_ids")
    )


def _register_anomalies(ledger: Ledger) -> DataFrame:
    """Return one row per unregistered trader and per register entry of a duplicated trader.

    These rows are joined instead of the full shareholder register, which is too large to broadcast,
    whereas anomalies are normally few.
    """
    anomalies, anomaly_count = materialize_with_count(
        movements(ledger.trade)
        .select("shareholder_id")
        .distinct()
        .join(ledger.shareholder, "shareholder_id", "left")
        .withColumn("entries", F.count("*").over(Window.partitionBy("shareholder_id")))
        .filter(F.col("type").isNull() | (F.col("entries") > 1))
        .select("shareholder_id", F.col("type").isNotNull().alias("registered"))
    )
    return (
        F.broadcast(anomalies) if anomaly_count <= _MAX_BROADCAST_ENTRIES else anomalies
    )


def _filter_relevant_lines(
    lines: DataFrame, issuer_ids: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Keep non-issuer statement lines that are unpriced or that open or close a position."""
    return (
        lines.filter(F.col("unpriced") | (_position_count_delta() != 0))
        .join(issuer_ids, "stock_id")
        .filter(~F.array_contains("issuer_ids", F.col("shareholder_id")))
        .join(anomalies, "shareholder_id", "left")
        .fillna(True, "registered")
    )


def _with_prior_position_count(
    lines: DataFrame, running_agg: Callable[..., DataFrame]
) -> DataFrame:
    """Return lines that neither open nor close a position, with the prior position count.

    `positions` counts the stock's registered positions just before the line's timestamp.
    """
    opens_or_closes = _position_count_delta() != 0
    deltas = lines.select(
        *_STOCK_TIME_KEY,
        "shareholder_id",
        "registered",
        opens_or_closes.alias("opens_or_closes"),
        F.when(F.col("registered"), _position_count_delta()).otherwise(0).alias("step"),
        *[
            F.when(~opens_or_closes, F.col(name)).alias(name)
            for name in ("trade_id", "share_change", "balance")
        ],
    )
    # Sort the output lines first within a timestamp so their counts exclude its deltas.
    sort_keys = ["transaction_time", "opens_or_closes", "shareholder_id"]
    with_counts = running_agg(
        deltas, ["stock_id"], sort_keys, positions=total(F.col("step"))
    )
    return with_counts.filter(~F.col("opens_or_closes")).drop("opens_or_closes", "step")


def _trades_with_issuer(ledger: Ledger) -> DataFrame:
    """Return unpriced, off-exchange trades against the issuer or stock ID, with their holder."""
    buyer = F.col("buyer_id")
    seller = F.col("seller_id")
    issuer = F.col("issuer_id")
    stock = F.col("stock_id")
    holder = (
        F.when(seller == issuer, buyer)
        .when(buyer == issuer, seller)
        .when(seller == stock, buyer)
        .when(buyer == stock, seller)
    )
    return (
        ledger.trade.filter(_is_unpriced_off_exchange())
        .join(issuers(ledger), "stock_id")
        .filter(holder != issuer)
        .select(
            *_STOCK_TIME_KEY,
            "trade_id",
            holder.alias("shareholder_id"),
            (~issuer.isin(buyer, seller)).alias("as_written"),
        )
    )


def split_adjusted_prices(ledger: Ledger) -> DataFrame:
    """Return every posted price with its `adjusted_price`, restated in terms of current shares.

    Splits do not update posted prices, so the raw history jumps at each split. `later_factor` is
    the product of the stock's split factors after the price's `time_start`. `doubtful` means that
    the product excludes a later event that may not have been a split.
    """
    log_factor = F.when(F.col("doubtful"), 0.0).otherwise(F.log("factor"))
    splits = materialize(past_splits(ledger)).withColumn("log_factor", log_factor)
    cumulative = running(
        splits, ["stock_id"], ["split_time"], so_far=total(F.col("log_factor"))
    )
    factor_history = cumulative.withColumns(
        {
            "time_start": F.col("split_time"),
            "time_end": F.lit(None).cast("timestamp_ntz"),
        }
    )
    prices = join_version_as_of(
        ledger.stock_price.withColumnRenamed("time_start", "posted"),
        factor_history,
        ["stock_id"],
        at="posted",
        value="so_far",
    ).withColumn("time_start", F.col("posted"))
    stock_totals = splits.groupBy("stock_id").agg(
        F.sum("log_factor").alias("overall"),
        F.max(F.when(F.col("doubtful"), F.col("split_time"))).alias("last_doubt"),
    )
    later_factor = F.exp(zero_if_null("overall") - zero_if_null("so_far"))
    return join_summary(prices, stock_totals, "stock_id", "left").select(
        *ledger.stock_price.columns,
        later_factor.alias("later_factor"),
        (F.col("price") / later_factor).alias("adjusted_price"),
        (F.col("posted") < F.col("last_doubt")).eqNullSafe(True).alias("doubtful"),
    )
