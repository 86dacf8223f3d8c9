"""Monthly mark-to-market profit and loss per holder.

A holding's value changes with every trade and price update, so joining holdings to prices would be
quadratic. Instead, each stock's price is integrated over time once, and each trade looks up the
cumulative integral. A holding's exposure between two trades is then its share count times the
difference between their integrals.

A stock that fits in one task is shuffled once with its prices, and its holdings are valued within
that partition. Only the few skewed stocks are split into segments and reshuffled at each step.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shareledger.functions.decimals import (
    CONVERTED,
    MONEY,
    SHARES,
    from_units,
    zero_if_null,
    to_units,
)
from shareledger.functions.times import month_start, to_micros
from shareledger.operators.joins import join_summary, union_all
from shareledger.operators.ordered import (
    Segments,
    latest,
    previous_non_null,
    run_in_place,
    store_and_run,
    total,
)
from shareledger.operators.spread import repartition_by_row_count
from shareledger.plans.currencies import join_quoted_rate
from shareledger.plans.positions import POSITION_KEY, issuers, movements
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize, materialize_with_count

_AMOUNT_TYPE = DecimalType(38, 2)
_STOCK_MONTH_KEY = ["stock_id", "month_start"]
# Tie-break order for events with the same timestamp: carried-forward price, posted price, trade.
_CARRIED, _POSTED, _TRADED = range(3)
_EVENT_ORDER = ["time", "event"]
# Splitting a stock into segments multiplies its shuffle volume by roughly this factor.
_SPLIT_THRESHOLD_FACTOR = 4


def monthly_portfolio_performance(ledger: Ledger) -> DataFrame:
    """Compute monthly portfolio performance for each registered holder.

    Rows run from the holder's first trade through the ledger's latest month. Self-trades are
    excluded, as are trades in the holder's own stock or a stock with no issuer. Shares are valued
    at the latest posted price that has a quoted exchange rate, or zero before the first such price.
    Timestamp ties are broken by lowest exchange ID, then highest price.

    `closing_value` is the month-end market value of the holdings, and `average_exposure` is the
    month's time-weighted mean of their absolute values. `net_invested` is purchase cost minus sale
    proceeds, excluding `unvalued_trades`, which lack a price or rate. `profit` is the change in
    `closing_value` minus `net_invested`. All amounts are in the reporting currency.
    """
    time = F.col("transaction_time")
    *month_bounds, row_count = ledger.trade.agg(
        month_start(F.min(time)), month_start(F.max(time)), F.count("*")
    ).first()
    first_month, last_month = (F.lit(month).cast("date") for month in month_bounds)
    curve = _price_curve(ledger, first_month, last_month)
    stocks = materialize(
        issuers(ledger).join(_month_end_prices(curve), "stock_id", "left")
    )
    events = union_all([_trade_events(ledger), curve.drop("unit_value")])
    row_count += curve.count()

    def value_holdings(
        stock_events: DataFrame, window_fn: Callable, join_fn: Callable
    ) -> DataFrame:
        positions = _traded_months(
            _priced_legs(stock_events, window_fn), window_fn, last_month
        )
        return _valued_months(join_fn(positions, stocks, "stock_id"))

    segments = Segments(
        events, ["stock_id"], _EVENT_ORDER, row_count, _SPLIT_THRESHOLD_FACTOR
    )
    holdings = []
    if segments.any_cut:
        events, skewed_events = segments.whole_and_cut(events)
        holdings.append(value_holdings(skewed_events, store_and_run, join_summary))
    holdings.append(
        value_holdings(
            repartition_by_row_count(events, 2 * row_count, "stock_id"),
            run_in_place,
            DataFrame.join,
        )
    )
    return _aggregate_by_holder(ledger, union_all(holdings), last_month)


def _price_curve(ledger: Ledger, first_month: Column, last_month: Column) -> DataFrame:
    """Build the `unit_value` time series for each stock and month.

    `price.area` holds the month-to-date integral of the absolute price.
    """
    month = F.col("month_start")
    unit_value = (F.col("price") * F.col("exchange_rate")).cast(CONVERTED)
    quotes = materialize(
        join_quoted_rate(ledger, ledger.stock_price.filter(F.col("price").isNotNull()))
        .withColumns(
            {"month_start": month_start("time_start"), "time": to_micros("time_start")}
        )
        .filter(month <= last_month)
        .groupBy(*_STOCK_MONTH_KEY, "time")
        .agg(
            F.max_by(unit_value, F.struct(F.bitwise_not("stock_ex_id"), "price")).alias(
                "unit_value"
            )
        )
    )
    next_quote_month = F.lead(month).over(Window.partitionBy("stock_id").orderBy(month))
    forward_filled = (
        quotes.groupBy(*_STOCK_MONTH_KEY)
        .agg(F.max_by("unit_value", "time").alias("unit_value"))
        .withColumn("until", F.coalesce(next_quote_month, last_month))
        .withColumn("month_start", F.greatest(F.add_months(month, 1), first_month))
        .withColumn("month_start", _explode_months(month, "until"))
        .withColumns(
            {"time": to_micros(month.cast("timestamp_ntz")), "event": F.lit(_CARRIED)}
        )
    )
    prices, row_count = materialize_with_count(
        union_all(
            [forward_filled.drop("until"), quotes.withColumn("event", F.lit(_POSTED))]
        )
    )
    abs_price = F.abs("unit_value").cast("double")
    segments = Segments(prices, _STOCK_MONTH_KEY, _EVENT_ORDER, row_count)
    lagged = segments.running(
        prices, before=previous_non_null(F.struct("time", abs_price.alias("height")))
    )
    interval_area = F.col("before.height") * (F.col("time") - F.col("before.time"))
    curve = segments.running_again(
        lagged, _EVENT_ORDER, area=total(zero_if_null(interval_area))
    )
    price = F.struct(F.col("time").alias("since"), abs_price.alias("height"), "area")
    return materialize(
        curve.select(
            *_STOCK_MONTH_KEY, *_EVENT_ORDER, "unit_value", price.alias("price")
        )
    )


def _month_end_prices(curve: DataFrame) -> DataFrame:
    """Build a `closings` map per stock, from each month to its last `unit_value` and `price`."""
    closing = F.max_by(F.struct("unit_value", "price"), F.struct(*_EVENT_ORDER))
    return (
        curve.groupBy(*_STOCK_MONTH_KEY)
        .agg(F.struct("month_start", closing).alias("entry"))
        .groupBy("stock_id")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("closings"))
    )


def _trade_events(ledger: Ledger) -> DataFrame:
    """Return trade events with `amount` in the reporting currency, excluding self-trades."""
    trades = ledger.trade.filter(~F.col("buyer_id").eqNullSafe(F.col("seller_id")))
    return join_quoted_rate(ledger, trades, "left").select(
        "stock_id",
        "buyer_id",
        "seller_id",
        "shares",
        month_start("transaction_time").alias("month_start"),
        to_micros("transaction_time").alias("time"),
        F.lit(_TRADED).alias("event"),
        (F.col("price_total") * F.col("exchange_rate")).alias("amount"),
        "trade_id",
    )


def _priced_legs(events: DataFrame, window_fn: Callable) -> DataFrame:
    """Return one row per trade leg, with its signed `invested` amount and as-of `price`."""
    timeline = window_fn(
        events,
        _STOCK_MONTH_KEY,
        [*_EVENT_ORDER, "trade_id"],
        price=latest(F.col("price")),
    )
    is_buyer = F.col("shareholder_id") == F.col("buyer_id")
    amount = F.col("amount")
    return movements(timeline.filter(F.col("event") == _TRADED)).select(
        *POSITION_KEY,
        "trade_id",
        "share_change",
        "month_start",
        "time",
        "price",
        F.when(is_buyer, amount).otherwise(-amount).alias("invested"),
    )


def _traded_months(
    legs: DataFrame, window_fn: Callable, last_month: Column
) -> DataFrame:
    """Aggregate trade legs by holding and month.

    `exposure` accumulates up to the month's last trade. `shares` is the balance after that trade
    and is valid through the month `until`.
    """
    month = F.col("month_start")
    point = _price_point(F.col("price"), F.col("time"))
    running_balances = window_fn(
        legs,
        POSITION_KEY,
        ["month_start", "time", "trade_id"],
        shares=total(F.col("share_change")),
        before=previous_non_null(F.struct(month, point.alias("mark"))),
    )
    prev_abs_shares = F.abs(F.col("shares") - F.col("share_change")).cast("double")
    prev_point = F.when(F.col("before.month_start") == month, F.col("before.mark"))
    sort_key = F.struct("time", "trade_id")
    positions = running_balances.groupBy(*POSITION_KEY, month).agg(
        F.max_by("shares", sort_key).alias("shares"),
        F.struct(
            F.max_by(point, sort_key).alias("last_trade"),
            F.sum(prev_abs_shares * _integrate_price(prev_point, point)).alias(
                "exposure"
            ),
            F.sum("invested").alias("invested"),
            F.count_if(F.col("invested").isNull()).alias("unvalued"),
        ).alias("traded"),
    )
    next_trade_month = F.lead(month).over(
        Window.partitionBy(*POSITION_KEY).orderBy(month)
    )
    end_month = F.coalesce(F.add_months(next_trade_month, -1), last_month)
    return positions.withColumn(
        "until", F.when(F.col("shares") == 0, month).otherwise(end_month)
    )


def _valued_months(positions: DataFrame) -> DataFrame:
    """Compute monthly closing value (`worth`) and mean `exposure` for open or traded holdings."""
    month = F.col("month_start")
    shares = F.col("shares")
    closing = F.col("closing")
    start, end = (
        to_micros(day.cast("timestamp_ntz")) for day in (month, F.add_months(month, 1))
    )
    remaining_integral = _integrate_price(
        F.col("traded.last_trade"), _price_point(closing.price, F.col("end"))
    )
    exposure_integral = (
        zero_if_null("traded.exposure")
        + F.abs(shares).cast("double") * remaining_integral
    )
    value_units = to_units(shares, SHARES.scale) * to_units(
        closing.unit_value, CONVERTED.scale
    )
    return (
        positions.filter(F.col("shareholder_id") != F.col("issuer_id"))
        .withColumn("traded_in", month)
        .withColumn("month_start", _explode_months(month, "until"))
        .withColumn("traded", F.when(month == F.col("traded_in"), F.col("traded")))
        .withColumns(
            {"closing": F.try_element_at("closings", month), "start": start, "end": end}
        )
        .select(
            "shareholder_id",
            month,
            value_units.alias("worth"),
            (exposure_integral / (F.col("end") - F.col("start"))).alias("exposure"),
            "traded.invested",
            "traded.unvalued",
        )
    )


def _aggregate_by_holder(
    ledger: Ledger, holdings: DataFrame, last_month: Column
) -> DataFrame:
    """Aggregate by registered holder and month, zero-filling months with no holdings or trades."""
    month = F.col("month_start")
    closing_value = from_units(
        F.sum("worth"), SHARES.scale + CONVERTED.scale, MONEY.scale
    )
    metrics = {
        "closing_value": zero_if_null(closing_value).cast(_AMOUNT_TYPE),
        "average_exposure": F.sum("exposure"),
        "net_invested": zero_if_null(F.round(F.sum("invested"), MONEY.scale)).cast(
            _AMOUNT_TYPE
        ),
        "unvalued_trades": F.sum("unvalued"),
    }
    holder_window = Window.partitionBy("shareholder_id").orderBy(month)
    end_month = F.coalesce(
        F.add_months(F.lead(month).over(holder_window), -1), last_month
    )
    prev_close = F.lag("closing_value").over(holder_window)
    return (
        holdings.groupBy("shareholder_id", month)
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
        .withColumns({"summed_in": month, "until": end_month})
        .join(ledger.shareholder.select("shareholder_id").distinct(), "shareholder_id")
        .withColumn("month_start", _explode_months(month, "until"))
        .select(
            "shareholder_id",
            month,
            *[
                zero_if_null(F.when(month == F.col("summed_in"), F.col(c))).alias(c)
                for c in metrics
            ],
        )
        .withColumn(
            "profit",
            F.col("closing_value") - zero_if_null(prev_close) - F.col("net_invested"),
        )
    )


def _explode_months(start: Column, end: Column | str) -> Column:
    """Generate one row per month from `start` to `end` inclusive, or none for an empty range."""
    end = F.col(end) if isinstance(end, str) else end
    return F.explode(
        F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    )


def _price_point(price: Column, time: Column) -> Column:
    return F.struct(price.alias("price"), time.alias("time"))


def _integrate_price(start: Column, end: Column) -> Column:
    """Integrate the absolute price between two price points in the same month.

    A null `start` means the start of the month.
    """

    def integrate_to(point: Column) -> Column:
        return zero_if_null(
            point.price.area + point.price.height * (point.time - point.price.since)
        )

    # Subtracting cumulative integrals would lose floating-point precision on very short intervals.
    is_same_quote = start.price.since == end.price.since
    constant_price_area = end.price.height * (end.time - start.time)
    return F.when(is_same_quote, constant_price_area).otherwise(
        integrate_to(end) - integrate_to(start)
    )
