"""Value at risk by historical simulation, applying past weekday returns to current holdings."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.functions.decimals import zero_if_null
from shareledger.functions.times import day_of, business_day_index
from shareledger.operators.joins import join_summary
from shareledger.plans.positions import POSITION_KEY, registered_holdings
from shareledger.plans.price_index import closing_price
from shareledger.plans.selections import LISTING_KEY
from shareledger.plans.valuation import latest_unit_values
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize, materialize_with_count

# Scenarios are aggregated in blocks of this many columns, few enough for whole-stage codegen.
_DAYS_PER_BLOCK = 32
_DAY_COLUMNS = [f"day_{offset}" for offset in range(_DAYS_PER_BLOCK)]
# Target number of running sums per task, with one sum per holder and scenario.
_SUMS_PER_TASK = 24_000_000
# A portfolio with more stocks than this would shuffle too many returns into a single task.
_WIDE_PORTFOLIO = 4096


def portfolio_value_at_risk(ledger: Ledger, tail_percent: int = 1) -> DataFrame:
    """Compute `gross_exposure`, `value_at_risk` and `expected_shortfall` per holder.

    Only valued holdings are included. Each weekday from the first to the last posted price is a
    scenario, and the tail is the worst `tail_percent` of scenarios, rounded up. Value at risk is
    the smallest tail loss and expected shortfall is the mean; both are null without scenarios.

    Holders are partitioned into groups and each task receives their stocks' returns once, so
    per-scenario losses are never shuffled. The exception is the few very wide portfolios, which are
    partially aggregated in the partitions that hold their stocks.
    """
    start_index, end_index = ledger.stock_price.agg(
        business_day_index(day_of(F.min("time_start"))),
        business_day_index(day_of(F.max("time_start")) + 1),
    ).first()
    num_scenarios = (end_index or 0) - (start_index or 0)
    tail_size = -(-num_scenarios * tail_percent // 100)
    unit_values = materialize(latest_unit_values(ledger))
    returns = materialize(_scenario_returns(ledger, unit_values, start_index or 0))
    holdings = materialize(
        registered_holdings(ledger).select(
            *POSITION_KEY, F.col("shares").cast("double")
        )
    )
    portfolio_sizes, num_holders = materialize_with_count(
        holdings.groupBy("shareholder_id").count()
    )
    wide_portfolios = materialize(
        portfolio_sizes.filter(F.col("count") > _WIDE_PORTFOLIO)
    )
    num_groups = max(
        ledger.spark.sparkContext.defaultParallelism,
        math.ceil(num_holders * max(num_scenarios, _DAYS_PER_BLOCK) / _SUMS_PER_TASK),
    )
    group_id = (
        F.pmod(F.xxhash64("shareholder_id"), F.lit(num_groups))
        .cast("int")
        .alias("group")
    )

    def holdings_with_returns(join_type: str) -> DataFrame:
        by_stock = (
            holdings.join(wide_portfolios, "shareholder_id", join_type)
            .groupBy("stock_id", group_id)
            .agg(F.collect_list(F.struct("shareholder_id", "shares")).alias("holdings"))
        )
        return join_summary(by_stock, returns, "stock_id")

    partitioned_holdings = holdings_with_returns("left_anti").repartitionById(
        num_groups, "group"
    )
    return (
        _worst_losses(partitioned_holdings, num_scenarios, tail_size)
        .unionByName(
            _worst_losses(holdings_with_returns("left_semi"), num_scenarios, tail_size)
        )
        .select(
            "shareholder_id",
            "gross_exposure",
            F.array_min("worst").alias("value_at_risk"),
            F.try_divide(
                F.aggregate("worst", F.lit(0.0), lambda acc, x: acc + x),
                F.lit(tail_size),
            ).alias("expected_shortfall"),
        )
    )


def _worst_losses(
    holdings_by_stock: DataFrame, num_scenarios: int, tail_size: int
) -> DataFrame:
    """Return each holder's `gross_exposure` and `tail_size` largest losses (`worst`)."""
    exposure = F.col("shares") * F.col("unit_value")
    losses = F.array(
        *[0.0 - F.sum(exposure * F.col(column)) for column in _DAY_COLUMNS]
    )
    block_losses = F.slice(losses, 1, num_scenarios - F.col("block") * _DAYS_PER_BLOCK)
    returns = {
        column: zero_if_null(F.try_element_at("moves", F.lit(offset).cast("byte")))
        for offset, column in enumerate(_DAY_COLUMNS)
    }

    def tail_losses(losses: Column) -> Column:
        return F.slice(F.sort_array(losses, asc=False), 1, tail_size).alias("worst")

    return (
        holdings_by_stock.withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), F.lit(num_scenarios // _DAYS_PER_BLOCK))),
        )
        .withColumn("moves", F.try_element_at("blocks", F.col("block")))
        .withColumns(returns)
        .select("group", "block", "unit_value", *_DAY_COLUMNS, F.inline("holdings"))
        .groupBy("group", "shareholder_id", "block")
        .agg(F.sum(F.abs(exposure)).alias("gross"), tail_losses(block_losses))
        .groupBy("group", "shareholder_id")
        .agg(
            F.max("gross").alias("gross_exposure"),
            tail_losses(F.flatten(F.collect_list("worst"))),
        )
    )


def _scenario_returns(ledger: Ledger, unit_values: DataFrame, first: int) -> DataFrame:
    """Return each valued stock's `unit_value` and daily returns.

    `blocks` is a nested map of returns, keyed by block and then by offset within the block. `first`
    is the business-day index of the first scenario.
    """

    def collect_map(key: Column, value: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value)))

    scenario = F.col("scenario")
    # A window partition has at most one row per weekday, however often prices are posted.
    previous_close = F.lag("close").over(
        Window.partitionBy("stock_id").orderBy(scenario)
    )
    returns = (
        ledger.stock_price.filter(F.col("price") > 0)
        .groupBy(
            *LISTING_KEY,
            (business_day_index(day_of("time_start")) - first).alias("scenario"),
        )
        .agg(closing_price())
        .join(unit_values, LISTING_KEY, "left_semi")
        .withColumn("move", F.col("close").cast("double") / previous_close - 1)
        .filter(scenario.isNotNull() & (F.col("move") != 0))
        .groupBy(
            "stock_id", F.floor(scenario / _DAYS_PER_BLOCK).cast("int").alias("block")
        )
        .agg(
            collect_map((scenario % _DAYS_PER_BLOCK).cast("byte"), "move").alias(
                "moves"
            )
        )
        .groupBy("stock_id")
        .agg(collect_map(F.col("block"), "moves").alias("blocks"))
    )
    return unit_values.select("stock_id", "unit_value").join(
        returns, "stock_id", "left"
    )
