"""Company ownership reports. See the `positions` module for the `balances_df` parameter."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.functions.decimals import SHARE_TOTAL, percent
from shareledger.functions.times import timestamp_ntz_literal
from shareledger.operators.joins import join_summary
from shareledger.operators.ordered import running, total
from shareledger.operators.ranking import keep_top_ranks
from shareledger.operators.similarity import find_similar_sets
from shareledger.plans.positions import (
    balances,
    nonzero_balances,
    outstanding_shares,
    owners,
    registered_holdings,
    share_capital,
)
from shareledger.sources.ledger import Ledger
from shareledger.sources.schemas import COMPANY
from shareledger.sources.scratch import materialize


def authorized_utilization(
    ledger: Ledger, balances_df: DataFrame | None = None
) -> DataFrame:
    """Compute `pct_issued`, the percentage of each stock's authorized shares outstanding."""
    return share_capital(ledger, balances_df).select(
        "company_name",
        "current_authorized",
        "total_outstanding",
        percent(F.col("total_outstanding"), F.col("current_authorized")).alias(
            "pct_issued"
        ),
    )


def direct_holder_ownership(
    ledger: Ledger, balances_df: DataFrame | None = None
) -> DataFrame:
    """Return each direct holder's stakes as percentages of outstanding and authorized shares."""
    holders = ledger.direct_holder.withColumnRenamed(
        "direct_holder_id", "shareholder_id"
    ).join(ledger.shareholder, "shareholder_id", "left_semi")
    return (
        _holder_stakes(ledger, holders, balances_df)
        .orderBy(*map(F.asc_nulls_last, ["last_name", "first_name", "company_name"]))
        .select("first_name", "last_name", "company_name", *_stake_columns())
    )


def company_cross_holdings(
    ledger: Ledger, balances_df: DataFrame | None = None
) -> DataFrame:
    """Return each company's stakes in other companies, treating equal names as the same company."""
    companies = ledger.company.select(
        F.col("company_id").alias("shareholder_id"), F.col("name").alias("holder_name")
    ).join(
        ledger.shareholder.filter(F.col("type") == COMPANY),
        "shareholder_id",
        "left_semi",
    )
    return (
        _holder_stakes(ledger, companies, balances_df)
        .filter(F.col("holder_name") != F.col("company_name"))
        .orderBy("holder_name", "company_name")
        .select("holder_name", "company_name", *_stake_columns())
    )


def _holder_stakes(
    ledger: Ledger, holders: DataFrame, balances_df: DataFrame | None
) -> DataFrame:
    """Join the non-zero positions of `holders` to each stock's share capital."""
    balances_df = balances(ledger.trade) if balances_df is None else balances_df
    positions = nonzero_balances(ledger, balances_df).join(holders, "shareholder_id")
    return join_summary(
        positions, share_capital(ledger, balances_df), "stock_id"
    ).withColumn(
        "shares", F.when(F.col("shareholder_id") != F.col("issuer_id"), F.col("shares"))
    )


def _stake_columns() -> list[Column]:
    shares = F.col("shares")
    return [
        shares,
        percent(shares, F.col("total_outstanding")).alias("pct_outstanding"),
        percent(shares, F.col("current_authorized")).alias("pct_authorized"),
    ]


def share_register_as_of(ledger: Ledger, record_time: date | datetime) -> DataFrame:
    """Return the share register just before `record_time`, by transaction (not booking) time."""
    snapshot = balances(
        ledger.trade.filter(
            F.col("transaction_time") < timestamp_ntz_literal(record_time)
        )
    )
    return join_summary(
        registered_holdings(ledger, snapshot),
        outstanding_shares(ledger, snapshot),
        "stock_id",
        "left",
    ).select(
        "stock_id",
        "shareholder_id",
        "type",
        "shares",
        percent(F.col("shares"), F.col("outstanding")).alias("pct_outstanding"),
    )


def top_holders_per_stock(ledger: Ledger, max_rank: int = 10) -> DataFrame:
    """Return each stock's top registered owners with names. Ties share a rank and are all kept."""
    top_holders = keep_top_ranks(
        materialize(
            registered_holdings(ledger).filter(F.col("shares") > 0).drop("issuer_id")
        ),
        "shares",
        ["stock_id"],
        max_rank,
        "holder_rank",
    )
    companies = ledger.company.select(
        F.col("company_id").alias("shareholder_id"), "name"
    )
    people = ledger.direct_holder.filter(
        F.coalesce("first_name", "last_name").isNotNull()
    ).select(
        F.col("direct_holder_id").alias("shareholder_id"),
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
    )
    holder_name = F.when(F.col("type") == COMPANY, F.col("name")).otherwise(
        F.col("full_name")
    )
    names = companies.join(people, "shareholder_id", "full")
    return (
        join_summary(top_holders, names, "shareholder_id", "left")
        .withColumn("holder_name", holder_name)
        .select(
            "stock_id", "shareholder_id", "holder_rank", "type", "holder_name", "shares"
        )
    )


def ownership_concentration(ledger: Ledger) -> DataFrame:
    """Compute each stock's top stake, Herfindahl index and minimum owner count for a majority."""
    shares = F.col("shares")
    owner_count = F.col("tied")
    held_shares = F.col("held_shares")
    size_groups = materialize(
        owners(ledger)
        .groupBy("stock_id", "shares")
        .agg(
            F.count("*").alias("tied"),
            F.sum(shares).cast(SHARE_TOTAL).alias("together"),
        )
    )
    stock_totals = size_groups.groupBy("stock_id").agg(
        F.sum("together").cast(SHARE_TOTAL).alias("held_shares")
    )
    running_totals = running(
        size_groups.withColumn("descending", -shares),
        ["stock_id"],
        ["descending"],
        through=total(F.col("together")),
    )
    # Count the owners of each holding size needed to exceed 50%, after including all larger owners.
    doubled_shortfall = held_shares - 2 * (F.col("through") - F.col("together")).cast(
        SHARE_TOTAL
    )
    owners_needed = (
        F.when(doubled_shortfall < 0, 0)
        .when(doubled_shortfall >= 2 * F.col("together"), owner_count)
        .otherwise(F.call_function("div", doubled_shortfall, 2 * shares) + 1)
    )
    stake = shares.cast("double") / held_shares.cast("double")
    return (
        join_summary(running_totals, stock_totals, "stock_id")
        .groupBy("stock_id")
        .agg(
            F.sum(owner_count).alias("owners"),
            F.max(held_shares).alias("held_shares"),
            F.max(stake).alias("top_stake"),
            F.least(F.sum(stake * stake * owner_count), F.lit(1.0)).alias("herfindahl"),
            F.sum(owners_needed).alias("owners_for_majority"),
        )
    )


def cross_border_holdings(ledger: Ledger) -> DataFrame:
    """Aggregate holdings between companies by holder country and issuer country."""
    domiciles = ledger.company.join(ledger.place, "place_id", "left").select(
        "company_id", "country"
    )
    return (
        owners(ledger)
        .join(domiciles.toDF("shareholder_id", "holder_country"), "shareholder_id")
        .join(domiciles.toDF("issuer_id", "issuer_country"), "issuer_id")
        .groupBy("holder_country", "issuer_country")
        .agg(
            F.count("*").alias("holdings"),
            F.count_distinct("shareholder_id").alias("holders"),
            F.count_distinct("issuer_id").alias("issuers"),
            F.sum("shares").cast(SHARE_TOTAL).alias("shares"),
        )
    )


def similar_shareholder_bases(
    ledger: Ledger, min_percent: int = 50, min_owners: int = 5
) -> DataFrame:
    """Find all stock pairs whose owner sets have a Jaccard similarity of at least `min_percent`."""
    members = owners(ledger).select(
        F.col("stock_id").alias("set_id"), F.col("shareholder_id").alias("member")
    )
    return find_similar_sets(members, min_percent, min_owners).toDF(
        "stock_id_a", "stock_id_b", "common_owners", "similarity"
    )
