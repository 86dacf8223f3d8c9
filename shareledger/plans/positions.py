"""Positions and outstanding shares, derived from trades and used as the basis for most reports.

The optional `balances_df` parameter takes the result of `balances` for the ledger's trades. Pass
the same DataFrame to several functions so the trades are aggregated only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.functions.decimals import SHARE_TOTAL, SHARES
from shareledger.sources.ledger import Ledger

POSITION_KEY = ["shareholder_id", "stock_id"]

POSITIONS_VIEW = "current_shareholder_shares"
STOCK_STATS_VIEW = "current_stocks_stats"


def issuers(ledger: Ledger, *company_columns: str | Column) -> DataFrame:
    """Return each stock with its issuing company's ID as `issuer_id`."""
    return ledger.company.filter(F.col("stock_id").isNotNull()).select(
        "stock_id", F.col("company_id").alias("issuer_id"), *company_columns
    )


def issuer_names(ledger: Ledger) -> DataFrame:
    """Return `issuers` with an added `company_name` column."""
    return issuers(ledger, F.col("name").alias("company_name"))


def issuer_positions(ledger: Ledger) -> DataFrame:
    """Return the `POSITION_KEY` of each issuer's position in its own stock."""
    return issuers(ledger).withColumnRenamed("issuer_id", "shareholder_id")


def issuer_trades(ledger: Ledger) -> DataFrame:
    """Return trades where the stock's issuer is the buyer or seller, with `issuer_id` added."""
    return ledger.trade.join(issuers(ledger), "stock_id").filter(
        F.col("issuer_id").isin(F.col("seller_id"), F.col("buyer_id"))
    )


def _issuer_shares(side: str) -> Column:
    return F.when(F.col(side) == F.col("issuer_id"), F.col("shares")).otherwise(0)


def net_issue() -> Column:
    """Return a trade's net change to outstanding shares. Requires an `issuer_id` column."""
    return _issuer_shares("seller_id") - _issuer_shares("buyer_id")


def issue_totals() -> list[Column]:
    """Return the `issued` and `bought_back` aggregate expressions for `issuer_trades`."""
    return [
        F.sum(_issuer_shares("seller_id")).alias("issued"),
        F.sum(_issuer_shares("buyer_id")).alias("bought_back"),
    ]


def movements(trades: DataFrame) -> DataFrame:
    """Explode each trade into one row per distinct counterparty, with a signed `share_change`.

    Null counterparties are dropped. A self-trade produces one row with a change of zero.
    """
    buyer = F.col("buyer_id")
    seller = F.col("seller_id")
    shares = F.col("shares")
    legs = F.array(
        F.struct(
            buyer.alias("shareholder_id"),
            F.when(buyer == seller, F.lit(0).cast(SHARES))
            .otherwise(shares)
            .alias("share_change"),
        ),
        F.struct(
            F.nullif(seller, buyer).alias("shareholder_id"),
            (-shares).alias("share_change"),
        ),
    )
    return trades.select("*", F.inline(legs)).filter(
        F.col("shareholder_id").isNotNull()
    )


def balances(trades: DataFrame) -> DataFrame:
    """Compute net `shares` and a `has_sold` flag per holder and stock, including zero balances.

    Both trade legs are read in a single scan and partially aggregated before a single shuffle.
    """
    return (
        movements(trades)
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum("share_change").alias("shares"),
            F.bool_or(F.col("seller_id").eqNullSafe(F.col("shareholder_id"))).alias(
                "has_sold"
            ),
        )
    )


def nonzero_balances(ledger: Ledger, balances_df: DataFrame | None = None) -> DataFrame:
    """Filter `balances` to open (non-zero) positions."""
    if balances_df is None:
        return balances(ledger.trade).filter(F.col("shares") != 0)
    # Reference `has_sold` to prevent column pruning: Spark reuses a shuffle exchange only when
    # the plan branches read the same aggregates from it.
    return balances_df.filter((F.col("shares") != 0) & F.col("has_sold").isNotNull())


def holdings(ledger: Ledger, balances_df: DataFrame | None = None) -> DataFrame:
    """Return non-zero positions in stocks that have an issuer, excluding the issuer's own."""
    return (
        nonzero_balances(ledger, balances_df)
        .join(issuers(ledger), "stock_id")
        .filter(F.col("shareholder_id") != F.col("issuer_id"))
        .select(*POSITION_KEY, "issuer_id", "shares")
    )


def registered_holdings(
    ledger: Ledger, balances_df: DataFrame | None = None
) -> DataFrame:
    """Return the `holdings` of registered shareholders, with the shareholder `type`."""
    return holdings(ledger, balances_df).join(ledger.shareholder, "shareholder_id")


def owners(ledger: Ledger) -> DataFrame:
    """Return positive `holdings`, including those of unregistered holders."""
    return holdings(ledger).filter(F.col("shares") > 0)


def outstanding_shares(
    ledger: Ledger, balances_df: DataFrame | None = None
) -> DataFrame:
    """Compute each issuer's net shares sold as `outstanding`; null or absent if it never sold."""
    if balances_df is None:
        # With few issuers, Spark pushes the semi-join below the aggregation. With many, the join
        # runs after aggregation has reduced each skewed stock to one row per holder.
        issuer_balances = balances(ledger.trade).join(
            issuer_positions(ledger), POSITION_KEY, "left_semi"
        )
    else:
        issuer_balances = balances_df.join(issuer_positions(ledger), POSITION_KEY)
    return issuer_balances.select(
        "stock_id", F.when(F.col("has_sold"), -F.col("shares")).alias("outstanding")
    )


def open_authorizations(ledger: Ledger) -> DataFrame:
    """Count open authorizations (`open_rows`) by stock and amount (`current_authorized`)."""
    return (
        ledger.shares_authorized.filter(F.col("time_end").isNull())
        .groupBy("stock_id", F.col("authorized").alias("current_authorized"))
        .agg(F.count("*").alias("open_rows"))
    )


def share_capital(ledger: Ledger, balances_df: DataFrame | None = None) -> DataFrame:
    """Return unsorted `stock_stats` with each stock's `issuer_id` and `company_name`."""
    return (
        issuer_names(ledger)
        .join(open_authorizations(ledger), "stock_id")
        .join(outstanding_shares(ledger, balances_df), "stock_id", "left")
        .withColumn(
            "total_outstanding",
            (F.col("outstanding") * F.col("open_rows")).cast(SHARE_TOTAL),
        )
    )


def label_positions(ledger: Ledger, positions: DataFrame) -> DataFrame:
    """Filter to registered holders' positions in known stocks and add the shareholder `type`.

    `shares` is set to null for an issuer's position in its own stock.
    """
    is_issuer = F.col("shareholder_id") == F.col("issuer_id")
    return (
        positions.join(ledger.shareholder, "shareholder_id")
        .join(issuers(ledger), "stock_id")
        .withColumn("shares", F.when(~is_issuer, F.col("shares")))
    )


def current_positions(
    ledger: Ledger, balances_df: DataFrame | None = None
) -> DataFrame:
    """Return registered holders' non-zero positions in stocks that have an issuer.

    A company's balance in its own stock is not a holding, so that row has null `shares`.
    """
    return (
        label_positions(ledger, nonzero_balances(ledger, balances_df))
        .select("shareholder_id", "type", "stock_id", "shares")
        .orderBy(*POSITION_KEY)
    )


def stock_stats(ledger: Ledger, balances_df: DataFrame | None = None) -> DataFrame:
    """Return authorized and outstanding shares for each stock with an open authorization.

    `total_outstanding` is null until the issuer's first sale. Each stock should have one open
    authorization. If it has several, each distinct amount produces a row, and duplicate amounts
    multiply `total_outstanding` by their count.
    """
    return (
        share_capital(ledger, balances_df)
        .select("stock_id", "current_authorized", "total_outstanding")
        .orderBy("stock_id")
    )


def register_views(ledger: Ledger) -> None:
    """Create or replace temporary SQL views for `current_positions` and `stock_stats`."""
    current_positions(ledger).createOrReplaceTempView(POSITIONS_VIEW)
    stock_stats(ledger).createOrReplaceTempView(STOCK_STATS_VIEW)


def positions_with_stock_stats(ledger: Ledger) -> DataFrame:
    """Join positions to stock statistics using Spark SQL over the two temporary views."""
    register_views(ledger)
    return ledger.spark.sql(f"""
        SELECT shareholder_id, type, stock_id, shares, current_authorized, total_outstanding
        FROM {POSITIONS_VIEW}
        JOIN (SELECT /*+ REBALANCE */ * FROM {STOCK_STATS_VIEW}) USING (stock_id)
    """)
