"""Assign and declare company stocks.

A request has a `company_name`, an `authorized` amount, a starting `price` and a `currency_name`.
An unknown currency is left null. The amount and price are not validated.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.changes.changeset import ChangeSet
from shareledger.changes.ids import get_max_id
from shareledger.changes.requests import (
    AMBIGUOUS,
    APPLIED,
    DUPLICATE,
    NOT_FOUND,
    SKIPPED,
    deduplicate_requests,
    is_applied,
    join_unique_match,
    flag_preceded_requests,
    finalize_outcomes,
)
from shareledger.functions.times import midnight, timestamp_ntz_literal
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize_with_count

STOCK_ARGUMENTS = ["company_name", "authorized", "price", "currency_name"]
# The `company` columns updated when a stock is created.
STOCK_TERMS = ["stock_id", "starting_price", "currency_id"]


def assign_stock(ledger: Ledger, requests: DataFrame, as_of: datetime) -> ChangeSet:
    """Assign each named company a new stock, authorized from midnight, replacing any prior one."""
    status = stock_status(duplicate=F.col("preceded"))
    return create_stocks(
        ledger,
        _with_company(ledger, requests),
        status,
        timestamp_ntz_literal(midnight(as_of)),
    )


def declare_stock(ledger: Ledger, requests: DataFrame, as_of: datetime) -> ChangeSet:
    """Create each named company's first stock, authorized from `as_of`; skip if it has one."""
    status = stock_status(skipped=has_stock())
    return create_stocks(
        ledger, _with_company(ledger, requests), status, timestamp_ntz_literal(as_of)
    )


def look_up_company(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Look up `company_name`, adding the match count (`companies`), `company_id` and `stock_id`."""
    companies = ledger.company.select(
        F.col("name").alias("company_name"), "company_id", "stock_id"
    )
    return join_unique_match(requests, companies, ["company_name"], "companies")


def _with_company(ledger: Ledger, requests: DataFrame) -> DataFrame:
    return look_up_company(ledger, deduplicate_requests(requests, *STOCK_ARGUMENTS))


def has_stock() -> Column:
    """Return whether the company has a stock as of the request. Requires the `preceded` flag."""
    return F.col("stock_id").isNotNull() | F.col("preceded")


def stock_status(
    skipped: Column | bool = False, duplicate: Column | bool = False
) -> Column:
    """Derive a request's status from its match counts and the skip and duplicate conditions."""
    return (
        F.when(F.col("companies") == 0, NOT_FOUND)
        .when(F.col("companies") > 1, AMBIGUOUS)
        .when(F.lit(skipped), SKIPPED)
        .when(F.col("currencies") > 1, AMBIGUOUS)
        .when(F.lit(duplicate), DUPLICATE)
        .otherwise(APPLIED)
    )


def create_stocks(
    ledger: Ledger, with_company: DataFrame, status: Column, time_start: Column
) -> ChangeSet:
    """Create and authorize one stock per applied request, updating each company to its latest.

    `status` can reference `currencies` (the number of currencies matching the name) and `preceded`
    (whether an earlier valid request exists for the same company).
    """
    currencies = ledger.currency.select(
        F.col("name").alias("currency_name"), "currency_id"
    )
    requests, row_count = materialize_with_count(
        join_unique_match(with_company, currencies, ["currency_name"], "currencies")
    )
    flagged = flag_preceded_requests(
        requests, ["company_id"], valid=F.col("currencies") <= 1
    )
    validated = flagged.withColumns(
        {"status": status, "time_start": time_start, "starting_price": F.col("price")}
    ).drop("stock_id")
    detail_columns = ["company_id", *STOCK_TERMS, "authorized", "time_start"]
    outcomes = finalize_outcomes(
        validated,
        detail_columns,
        "stock_id",
        get_max_id(ledger, "stock_id"),
        row_count=row_count,
    )
    new_stocks = outcomes.filter(is_applied())
    latest_stocks = new_stocks.groupBy("company_id").agg(
        F.max_by(F.struct(*STOCK_TERMS), "request_id").alias("new")
    )
    new_terms = F.col("new")
    companies = ledger.company.join(latest_stocks, "company_id", "left").withColumns(
        {
            name: F.when(new_terms.isNotNull(), new_terms[name]).otherwise(F.col(name))
            for name in STOCK_TERMS
        }
    )
    return ChangeSet(
        outcomes, {"shares_authorized": new_stocks}, {"company": companies}
    )
