"""Data quality checks for the ledger, which enforces no constraints on write."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.functions.decimals import SHARE_TOTAL, zero_if_null
from shareledger.functions.times import month_start
from shareledger.operators.joins import union_all
from shareledger.operators.ordered import previous_non_null, running
from shareledger.plans.positions import balances, issuers, nonzero_balances
from shareledger.plans.selections import LISTING_KEY
from shareledger.sources.ledger import Ledger
from shareledger.sources.schemas import COMPANY, DIRECT_HOLDER, LEDGER_SCHEMAS
from shareledger.sources.scratch import materialize

# Maps each table's foreign key columns to the tables they reference.
FOREIGN_KEYS = {
    "trade": {
        "buyer_id": "shareholder",
        "seller_id": "shareholder",
        "stock_id": "company",
        "stock_ex_id": "stock_exchange",
    },
    "direct_holder": {"direct_holder_id": "shareholder"},
    "company": {
        "company_id": "shareholder",
        "currency_id": "currency",
        "place_id": "place",
    },
    "shares_authorized": {"stock_id": "company"},
    "stock_listing": {"stock_id": "company", "stock_ex_id": "stock_exchange"},
    "stock_price": {"stock_id": "company", "stock_ex_id": "stock_exchange"},
    "stock_exchange": {"currency_id": "currency"},
    "currency_conversion": {
        "from_currency_id": "currency",
        "to_currency_id": "currency",
    },
}
# The key column of each referenced table. A company is referenced by the stock it issues.
TARGET_COLUMNS = {
    "shareholder": "shareholder_id",
    "company": "stock_id",
    "stock_exchange": "stock_ex_id",
    "currency": "currency_id",
    "place": "place_id",
}


def column_profile(ledger: Ledger) -> DataFrame:
    """Return row and null counts for every column of the eleven ledger tables."""

    def profile_table(table: str) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
            )
            for column in ledger[table].columns
        ]
        return (
            ledger[table]
            .agg(F.array(*column_stats).alias("columns"))
            .select(F.inline("columns"))
        )

    return union_all(map(profile_table, LEDGER_SCHEMAS))


def ledger_reference_audit(ledger: Ledger) -> DataFrame:
    """Return the orphaned foreign key values in each column, with their row counts."""

    def unpivot_foreign_keys(table: str) -> DataFrame:
        key_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(target).alias("target"),
                F.col(column).alias("missing_id"),
            )
            for column, target in FOREIGN_KEYS[table].items()
        ]
        return ledger[table].select(
            F.lit(table).alias("table_name"), F.inline(F.array(*key_structs))
        )

    valid_keys = union_all(
        ledger[table].select(
            F.lit(table).alias("target"), F.col(column).alias("missing_id")
        )
        for table, column in TARGET_COLUMNS.items()
    )
    return (
        union_all(map(unpivot_foreign_keys, FOREIGN_KEYS))
        .filter(F.col("missing_id").isNotNull())
        .groupBy("table_name", "column_name", "target", "missing_id")
        .agg(F.count("*").alias("row_count"))
        .join(valid_keys, ["target", "missing_id"], "left_anti")
        .select("table_name", "column_name", "missing_id", "row_count")
    )


def holder_register_audit(ledger: Ledger) -> DataFrame:
    """Find holders with inconsistent rows across `shareholder`, `direct_holder` and `company`.

    A holder should have a shareholder row and one detail row in the table for its type. `fault` is
    the first match among "unregistered", "person_and_company", "no_details" (the result of deleting
    a person) and "wrong_type". `positions` counts the holder's long and short positions.
    """
    people = ledger.direct_holder.select(
        F.col("direct_holder_id").alias("shareholder_id"),
        F.lit(DIRECT_HOLDER).alias("person"),
    )
    companies = ledger.company.select(
        F.col("company_id").alias("shareholder_id"), F.lit(COMPANY).alias("company")
    )
    detail_type = F.coalesce("person", "company")
    fault = (
        F.when(F.col("type").isNull(), "unregistered")
        .when(
            F.col("person").isNotNull() & F.col("company").isNotNull(),
            "person_and_company",
        )
        .when(detail_type.isNull(), "no_details")
        .when(detail_type != F.col("type"), "wrong_type")
    )
    return (
        ledger.shareholder.join(people, "shareholder_id", "full")
        .join(companies, "shareholder_id", "full")
        .filter(fault.isNotNull())
        .join(
            nonzero_balances(ledger).groupBy("shareholder_id").count(),
            "shareholder_id",
            "left",
        )
        .select(
            "shareholder_id",
            "type",
            fault.alias("fault"),
            zero_if_null("count").alias("positions"),
        )
    )


def validity_interval_audit(ledger: Ledger) -> DataFrame:
    """Find authorization and price histories with inconsistent validity intervals.

    A valid history has exactly one open row and no gaps, overlaps or reversed intervals.
    """
    history_stats = union_all(
        [
            _audit_history_table(
                ledger, "shares_authorized", ["stock_id"], "authorized"
            ),
            _audit_history_table(ledger, "stock_price", LISTING_KEY, "price"),
        ]
    )
    fault_cols = ["gaps", "overlaps", "reversed_rows"]
    return history_stats.filter(
        (F.greatest(*fault_cols) > 0) | (F.col("open_rows") != 1)
    ).select("table_name", *LISTING_KEY, "versions", "open_rows", *fault_cols)


def _audit_history_table(
    ledger: Ledger, table: str, keys: list[str], value_col: str
) -> DataFrame:
    start = F.col("time_start")
    end = F.col("time_end")
    previous_end = F.col("before.time_end")
    versions = materialize(ledger[table].distinct()).withColumn("is_open", end.isNull())
    order_by = ["time_start", "is_open", "time_end", value_col]
    return (
        running(
            versions,
            keys,
            order_by,
            before=previous_non_null(F.struct("is_open", "time_end")),
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_open").alias("open_rows"),
            F.count_if(previous_end < start).alias("gaps"),
            F.count_if(F.col("before.is_open") | (previous_end > start)).alias(
                "overlaps"
            ),
            F.count_if(end < start).alias("reversed_rows"),
        )
        .withColumn("table_name", F.lit(table))
    )


def share_reconciliation(ledger: Ledger) -> DataFrame:
    """Break down each stock's outstanding shares into registered, unregistered and unassigned."""
    shares = F.col("shares")

    def sum_shares_if(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, shares))).cast(SHARE_TOTAL)

    is_issuer = F.col("shareholder_id") == F.col("issuer_id")
    is_registered = F.col("type").isNotNull()
    positions = balances(ledger.trade).join(
        ledger.shareholder, "shareholder_id", "left"
    )
    holding_totals = (
        positions.join(issuers(ledger), "stock_id")
        .groupBy("stock_id")
        .agg(
            (-sum_shares_if(is_issuer)).alias("outstanding"),
            sum_shares_if(~is_issuer & is_registered).alias("registered_shares"),
            sum_shares_if(~is_issuer & ~is_registered).alias("unregistered_shares"),
        )
    )
    no_buyer = F.col("buyer_id").isNull()
    no_seller = F.col("seller_id").isNull()
    unassigned_totals = (
        ledger.trade.filter(no_buyer | no_seller)
        .groupBy("stock_id")
        .agg(
            (sum_shares_if(no_buyer) - sum_shares_if(no_seller)).alias(
                "unassigned_shares"
            )
        )
    )
    metric_cols = [
        "outstanding",
        "registered_shares",
        "unregistered_shares",
        "unassigned_shares",
    ]
    return (
        issuers(ledger)
        .join(holding_totals, "stock_id", "left")
        .join(unassigned_totals, "stock_id", "left")
        .select(
            "stock_id",
            *[zero_if_null(name).cast(SHARE_TOTAL).alias(name) for name in metric_cols]
        )
        .withColumn("balanced", F.col("outstanding") == F.col("registered_shares"))
    )


def trade_audit_sample(
    ledger: Ledger, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Return a stratified random sample of trades with sampling weights.

    Up to `per_stratum` trades are sampled per exchange and month, with off-exchange trades in their
    own strata. Sampling hashes the trade id, so it is deterministic for the same trades and `seed`.
    """
    trades = ledger.trade.select(
        "trade_id",
        "stock_ex_id",
        month_start("transaction_time").alias("month_start"),
        "shares",
    )
    stratum_cols = ["stock_ex_id", "month_start"]
    # Spark applies the row-number limit before the shuffle, so each task sends only its top rows.
    window = Window.partitionBy(*stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), "trade_id"), "trade_id"
    )
    sampled_trades = trades.withColumn("draw", F.row_number().over(window)).filter(
        F.col("draw") <= per_stratum
    )
    # A struct join key is null-safe, which preserves the strata of off-exchange trades.
    join_key = F.struct(*stratum_cols).alias("stratum")
    sizes = (
        trades.groupBy(*stratum_cols)
        .count()
        .select(join_key, F.col("count").alias("stratum_trades"))
    )
    weight = F.col("stratum_trades") / F.least("stratum_trades", F.lit(per_stratum))
    return (
        sampled_trades.select(*trades.columns, join_key)
        .join(sizes, "stratum")
        .select(*trades.columns, "stratum_trades", weight.alias("weight"))
    )
