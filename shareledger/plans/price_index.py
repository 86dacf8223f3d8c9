"""Daily market-cap-weighted price index for each exchange.

Listings are never expanded to one row per calendar day. Rows exist only for days on which a close
or weight changes, and those deltas are summed per exchange and carried forward in exact decimals.
Every window partition has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.functions.decimals import SHARE_TOTAL, zero_if_null
from shareledger.functions.times import day_of
from shareledger.plans.positions import issuer_trades, net_issue
from shareledger.plans.selections import LISTING_KEY
from shareledger.sources.ledger import Ledger

BASE_LEVEL = 100.0


def closing_price() -> Column:
    """Aggregate to a period's close: the latest price, breaking ties by highest price."""
    return F.max(F.struct("time_start", "price"))["price"].alias("close")


def exchange_price_index(ledger: Ledger) -> DataFrame:
    """Compute `members`, `daily_factor` and the chain-linked `index_level` per exchange and date.

    A member is a listing that had a close and outstanding shares on the previous day. The factor is
    the value of those shares at the current day's closes divided by their value at the previous
    day's, or 1 if there are no members. Dates run from an exchange's first close to the last date
    of any posted price.
    """
    exchange_window = Window.partitionBy("stock_ex_id").orderBy("day")
    last_day = F.col("last_day")
    changes = (
        _daily_changes(ledger)
        .withColumn(
            "last_day", ledger.stock_price.agg(day_of(F.max("time_start"))).scalar()
        )
        .filter(F.col("day") <= last_day)
        .withColumns(
            {
                "until": F.coalesce(F.lead("day").over(exchange_window) - 1, last_day),
                "members": F.sum("joined").over(exchange_window),
                "value": F.sum("value_added").over(exchange_window),
            }
        )
        .withColumn("index_date", F.explode(F.sequence("day", "until")))
    )

    def delta_on_index_date(column: str) -> Column:
        return F.when(F.col("index_date") == F.col("day"), F.col(column)).otherwise(0)

    opening_value = F.col("value") - delta_on_index_date("value_added")
    factor = F.try_divide(
        (opening_value + delta_on_index_date("price_move")).cast("double"),
        opening_value.cast("double"),
    )
    cumulative_window = Window.partitionBy("stock_ex_id").orderBy("index_date")
    return changes.select(
        "stock_ex_id",
        "index_date",
        (F.col("members") - delta_on_index_date("joined")).alias("members"),
        F.coalesce(factor, F.lit(1.0)).alias("daily_factor"),
    ).withColumn(
        "index_level", BASE_LEVEL * F.product("daily_factor").over(cumulative_window)
    )


def _daily_changes(ledger: Ledger) -> DataFrame:
    """Sum net new members (`joined`), `value_added` and `price_move` per exchange and `day`."""
    listings = ledger.stock_listing.join(
        ledger.stock_exchange, "stock_ex_id", "left_semi"
    )
    closes = (
        ledger.stock_price.filter(F.col("price") > 0)
        .groupBy(*LISTING_KEY, day_of("time_start").alias("day"))
        .agg(closing_price())
        .join(listings, LISTING_KEY, "left_semi")
    )
    issuances = (
        issuer_trades(ledger)
        .groupBy("stock_id", day_of("transaction_time").alias("day"))
        .agg(F.sum(net_issue()).alias("issued"))
        .join(listings.select(*LISTING_KEY), "stock_id")
    )
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("day")
    close = F.last("close", ignorenulls=True).over(listing_window)
    outstanding = F.sum("issued").over(listing_window).cast(SHARE_TOTAL)
    listing_states = closes.join(issuances, [*LISTING_KEY, "day"], "full").withColumns(
        {
            "close": close,
            "weight": F.when(close.isNotNull() & (outstanding > 0), outstanding),
        }
    )

    def delta(value: Column) -> Column:
        return value - zero_if_null(F.lag(value).over(listing_window))

    deltas = {
        "joined": delta(F.col("weight").isNotNull().cast("int")),
        "value_added": delta(zero_if_null(F.col("close") * F.col("weight"))),
        "price_move": zero_if_null(
            delta(F.col("close")) * F.lag("weight").over(listing_window)
        ),
    }
    sums = [F.sum(name).alias(name) for name in deltas]
    priced_states = listing_states.filter(F.col("close").isNotNull())
    return priced_states.withColumns(deltas).groupBy("stock_ex_id", "day").agg(*sums)
