"""Replay a queue of all nine request kinds as if processed sequentially, in request order.

Dependencies are acyclic: registrations determine how company names resolve, which affects stock
requests, which in turn affect listings and splits. Requests are therefore applied in four set-based
stages. Each stage records the request id at which each change takes effect, so a request in a later
stage sees exactly the changes made by lower request ids.

Unlike in a single-kind batch, a second stock assignment or split for the same target is not a
duplicate: it is applied to the result of the first.
"""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.changes import holders, listings, stocks
from shareledger.changes.changeset import ChangeSet, Run
from shareledger.changes.compound import split_in_order, split_requests
from shareledger.changes.holders import PERSON_NAME_COLUMNS
from shareledger.changes.ids import get_max_id
from shareledger.changes.requests import (
    APPLIED,
    deduplicate_requests,
    is_applied,
    filter_by_kind,
    finalize_outcomes,
)
from shareledger.functions.times import midnight, timestamp_ntz_literal
from shareledger.operators.joins import join_summary, union_all
from shareledger.operators.ordered import (
    latest,
    previous_non_null,
    running,
    store_and_run,
)
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize

# History table of each company's stocks, with validity intervals expressed as request ids.
STOCK_HISTORY = "stock_tenures"

# Sentinel request id for ledger rows that predate the queue.
_MIN_REQUEST_ID = -(2**63)


def replay_journal(run: Run) -> DataFrame:
    """Apply every request in a run, skipping completed stages on restart.

    Returns one row per request with its `kind` and `status`. Applied requests also include the new
    holder id, the new stock or listing ids, or the number of trades booked by a split.
    Requests outside the nine supported kinds remain in the queue.
    """
    registered = run.apply(
        "journal/holders",
        ["register_holder", "register_company", "remove_holder"],
        _register_and_remove_holders,
    )
    created = run.apply(
        "journal/stocks",
        ["assign_stock", "declare_stock"],
        partial(_create_stocks, registered, run.as_of),
    )
    tenures = run.written("journal/stocks", STOCK_HISTORY)
    listed = run.apply(
        "journal/listings",
        ["list_at_price", "list_converted"],
        partial(_create_listings, registered, tenures, run.as_of),
    )
    split = run.apply(
        "journal/splits",
        ["split", "reverse_split"],
        partial(_apply_splits, tenures, run.as_of),
    )
    return (
        union_all([registered, created, listed, split])
        .join(deduplicate_requests(run.requests, "kind"), "request_id")
        .select(
            "request_id",
            "kind",
            "status",
            "shareholder_id",
            "stock_id",
            "stock_ex_id",
            "new_trades",
        )
    )


def _register_and_remove_holders(ledger: Ledger, requests: DataFrame) -> ChangeSet:
    """Apply holder registrations and removals.

    People and companies share one id sequence. A removal does not affect later registrations.
    """
    validated = union_all(
        [
            holders.validate_person_requests(
                filter_by_kind(requests, "register_holder")
            ),
            holders.validate_company_requests(
                ledger, filter_by_kind(requests, "register_company")
            ),
        ]
    )
    detail_columns = [
        "shareholder_id",
        "type",
        *PERSON_NAME_COLUMNS,
        "company_name",
        "place_id",
    ]
    registered = finalize_outcomes(
        validated,
        detail_columns,
        "shareholder_id",
        get_max_id(ledger, "shareholder_id"),
    )

    removals = deduplicate_requests(
        filter_by_kind(requests, "remove_holder"), *PERSON_NAME_COLUMNS
    )
    latest_removals = removals.groupBy(*PERSON_NAME_COLUMNS).agg(
        F.max("request_id").alias("removed_at")
    )
    people = union_all(
        [ledger.direct_holder, holders.build_direct_holder_rows(registered)]
    )
    remaining = join_summary(
        people, latest_removals, PERSON_NAME_COLUMNS, "left"
    ).filter(F.col("removed_at").isNull() | (F.col("removed_at") < F.col("request_id")))
    return ChangeSet(
        union_all([registered, removals.withColumn("status", F.lit(APPLIED))]),
        append={
            "shareholder": registered.filter(is_applied()),
            "company": holders.build_company_rows(registered),
        },
        replace={"direct_holder": remaining},
    )


def _create_stocks(
    registered: DataFrame, as_of: datetime, ledger: Ledger, requests: DataFrame
) -> ChangeSet:
    requests = deduplicate_requests(requests, "kind", *stocks.STOCK_ARGUMENTS)
    is_declaration = F.col("kind") == "declare_stock"
    changeset = stocks.create_stocks(
        ledger,
        _with_company_as_of_request(ledger, registered, requests),
        stocks.stock_status(skipped=is_declaration & stocks.has_stock()),
        F.when(is_declaration, timestamp_ntz_literal(as_of)).otherwise(
            timestamp_ntz_literal(midnight(as_of))
        ),
    )
    return replace(
        changeset,
        records={
            STOCK_HISTORY: _build_stock_history(
                ledger, changeset.outcomes.filter(is_applied())
            )
        },
    )


def _create_listings(
    registered: DataFrame,
    tenures: DataFrame,
    as_of: datetime,
    ledger: Ledger,
    requests: DataFrame,
) -> ChangeSet:
    priced_requests = deduplicate_requests(
        filter_by_kind(requests, "list_at_price"), *listings.PRICED_ARGUMENTS
    )
    with_company = _with_company_as_of_request(
        ledger, registered, priced_requests
    ).drop("stock_id")
    stock_changes = tenures.select(
        "company_id", F.col("time_start").alias("request_id"), "stock_id"
    )
    # `companies` is non-null only on request rows.
    with_stock = store_and_run(
        union_all([with_company, stock_changes]),
        ["company_id"],
        ["request_id", "companies"],
        stock_id=latest(F.col("stock_id")),
    ).dropna(subset=["companies"])
    converted_requests = deduplicate_requests(
        filter_by_kind(requests, "list_converted"), *listings.CONVERTED_ARGUMENTS
    )
    proposed = [
        listings.propose_priced_listings(ledger, with_stock, as_of),
        listings.propose_converted_listings(
            ledger, _with_issuer_as_of_request(tenures, converted_requests), as_of
        ),
    ]
    return listings.create_listings(ledger, union_all(proposed))


def _apply_splits(
    tenures: DataFrame, as_of: datetime, ledger: Ledger, requests: DataFrame
) -> ChangeSet:
    return split_in_order(
        ledger, _with_issuer_as_of_request(tenures, split_requests(requests)), as_of
    )


def _effective_from() -> Column:
    return F.coalesce("request_id", F.lit(_MIN_REQUEST_ID))


def _with_company_as_of_request(
    ledger: Ledger, registered: DataFrame, requests: DataFrame
) -> DataFrame:
    """Look up each `company_name` among the companies registered before its request.

    Only the first two companies per name matter: the name is ambiguous once the second registers.
    """
    new_companies = holders.build_company_rows(registered).select(
        "company_id", "request_id"
    )
    candidates = materialize(
        ledger.company.join(new_companies, "company_id", "left").select(
            F.col("name").alias("company_name"),
            _effective_from().alias("since"),
            "company_id",
            "stock_id",
        )
    )
    first_per_name = candidates.groupBy("company_name").agg(
        F.min(F.struct("since", "company_id", "stock_id")).alias("first")
    )
    duplicate_since = F.when(
        F.col("company_id") != F.col("first.company_id"), F.col("since")
    )
    name_lookup = (
        join_summary(candidates, first_per_name, "company_name")
        .groupBy("company_name", "first")
        .agg(F.min(duplicate_since).alias("shared_since"))
    )
    request_id = F.col("request_id")
    match_count = (
        F.when(F.col("shared_since") <= request_id, 2)
        .when(F.col("first.since") <= request_id, 1)
        .otherwise(0)
    )
    unique_match = F.when(match_count == 1, F.col("first"))
    return join_summary(requests, name_lookup, "company_name", "left").select(
        *requests.columns,
        match_count.alias("companies"),
        unique_match["company_id"].alias("company_id"),
        unique_match["stock_id"].alias("stock_id"),
    )


def _build_stock_history(prior_ledger: Ledger, new_stocks: DataFrame) -> DataFrame:
    """Build each company's history of existing and new stocks, with request ids as time bounds."""
    company_stocks = union_all(
        [prior_ledger.company.filter(F.col("stock_id").isNotNull()), new_stocks]
    ).select("company_id", *stocks.STOCK_TERMS, _effective_from().alias("time_start"))
    return running(
        company_stocks.withColumn("newest_first", F.bitwise_not("time_start")),
        ["company_id"],
        ["newest_first"],
        time_end=previous_non_null(F.col("time_start")),
    ).drop("newest_first")


def _with_issuer_as_of_request(tenures: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each stock's starting price and currency, and its `issuer_id` as of the request, if any."""
    request_id = F.col("request_id")
    is_active = (F.col("time_start") <= request_id) & ~(
        F.col("time_end") <= request_id
    ).eqNullSafe(True)
    return requests.join(tenures, "stock_id", "left").select(
        *requests.columns,
        F.when(is_active, F.col("company_id")).alias("issuer_id"),
        "starting_price",
        "currency_id",
    )
