"""Conversion from each exchange's currency into the reporting currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.sources.ledger import Ledger
from shareledger.sources.schemas import REPORTING_CURRENCY_ID
from shareledger.sources.scratch import materialize_with_count


def join_exchange_currency(
    ledger: Ledger, df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `currency_id` of each row's exchange."""
    return df.join(
        ledger.stock_exchange.select("stock_ex_id", "currency_id"), "stock_ex_id", how
    )


def join_quoted_rate(
    ledger: Ledger,
    df: DataFrame,
    how: str = "inner",
    to_currency_id: int = REPORTING_CURRENCY_ID,
) -> DataFrame:
    """Add the quoted `exchange_rate` from each row's exchange currency to `to_currency_id`.

    Rates are directional and never inverted or chained; even a same-currency rate needs a row.
    The two lookup tables are joined separately so that Spark can tell from their file sizes that
    each is small enough to broadcast.
    """
    rates = ledger.currency_conversion.filter(
        F.col("to_currency_id") == to_currency_id
    ).select(F.col("from_currency_id").alias("currency_id"), "exchange_rate")
    with_currency = join_exchange_currency(ledger, df, how)
    return with_currency.join(rates, "currency_id", how).drop("currency_id")


def chained_rates(
    ledger: Ledger, to_currency_id: int = REPORTING_CURRENCY_ID
) -> DataFrame:
    """Return the shortest path's `hops` and cross `rate` per currency convertible to the target.

    Runs a breadth-first search from the target currency, one hop per iteration. Ties between
    paths of equal length are broken by the lowest next currency id.
    """
    quotes = ledger.currency_conversion.select(
        F.col("from_currency_id").alias("currency_id"),
        F.col("to_currency_id").alias("via"),
        F.col("exchange_rate").cast("double"),
    )
    paths = ledger.spark.range(
        to_currency_id, to_currency_id + 1, numPartitions=1
    ).select(
        F.col("id").alias("currency_id"),
        F.lit(0).alias("hops"),
        F.lit(1.0).alias("rate"),
    )
    hops, frontier_size = 0, 1
    while frontier_size:
        frontier = paths.filter(F.col("hops") == hops).withColumnRenamed(
            "currency_id", "via"
        )
        hops += 1
        new_paths = (
            quotes.join(paths, "currency_id", "left_anti")
            .join(frontier, "via")
            .groupBy("currency_id")
            .agg(
                F.lit(hops).alias("hops"),
                F.min_by(F.col("exchange_rate") * F.col("rate"), "via").alias("rate"),
            )
        )
        paths, frontier_size = materialize_with_count(
            paths.unionByName(new_paths), F.col("hops") == hops
        )
    return paths
