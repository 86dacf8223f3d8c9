"""List stocks on exchanges. Each new listing starts a price history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.changes.changeset import ChangeSet
from shareledger.changes.requests import (
    AMBIGUOUS,
    APPLIED,
    DUPLICATE,
    NOT_FOUND,
    OVERFLOW,
    deduplicate_requests,
    is_applied,
    join_unique_match,
    flag_preceded_requests,
    finalize_outcomes,
)
from shareledger.changes.stocks import look_up_company
from shareledger.functions.decimals import MONEY
from shareledger.functions.times import midnight, timestamp_ntz_literal
from shareledger.plans.positions import issuers
from shareledger.plans.selections import LISTING_KEY
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize

PRICED_ARGUMENTS = ["company_name", "exchange_name", "stock_symbol", "price"]
CONVERTED_ARGUMENTS = [*LISTING_KEY, "stock_symbol"]

# The legacy system stored starting prices and rates with two decimal places, below this limit.
LEGACY_LIMIT = 10_000

_LISTING_COLUMNS = [*LISTING_KEY, "stock_symbol", "price", "time_start"]


def list_stock_at_price(
    ledger: Ledger, requests: DataFrame, as_of: datetime
) -> ChangeSet:
    """List the stock of each `company_name` on `exchange_name` as `stock_symbol`.

    The price history starts at midnight with the request's `price`, without currency conversion.
    """
    with_company = look_up_company(
        ledger, deduplicate_requests(requests, *PRICED_ARGUMENTS)
    )
    return create_listings(ledger, propose_priced_listings(ledger, with_company, as_of))


def list_stock_converted(
    ledger: Ledger, requests: DataFrame, as_of: datetime, as_written: bool = False
) -> ChangeSet:
    """List each `stock_id` on `stock_ex_id` as `stock_symbol`.

    The price history starts at `as_of` with the issuer's starting price, converted at the rate
    quoted from its currency to the exchange's and rounded once. `as_written` reproduces the legacy
    system, which first rounded the rate to two decimal places and rejected starting prices and
    rates with a magnitude of `LEGACY_LIMIT` or more.
    """
    with_issuer = deduplicate_requests(requests, *CONVERTED_ARGUMENTS).join(
        issuers(ledger, "starting_price", "currency_id"), "stock_id", "left"
    )
    return create_listings(
        ledger, propose_converted_listings(ledger, with_issuer, as_of, as_written)
    )


def propose_priced_listings(
    ledger: Ledger, with_company: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a candidate listing per name-based request, setting `fault` if a lookup fails."""
    exchanges = ledger.stock_exchange.select(
        F.col("name").alias("exchange_name"), "stock_ex_id"
    )
    rejection_reason = F.when(F.greatest("companies", "exchanges") > 1, AMBIGUOUS).when(
        F.col("stock_id").isNull() | F.col("stock_ex_id").isNull(), NOT_FOUND
    )
    return (
        join_unique_match(with_company, exchanges, ["exchange_name"], "exchanges")
        .withColumns(
            {
                "fault": rejection_reason,
                "time_start": timestamp_ntz_literal(midnight(as_of)),
            }
        )
        .select("request_id", "fault", *_LISTING_COLUMNS)
    )


def propose_converted_listings(
    ledger: Ledger, with_issuer: DataFrame, as_of: datetime, as_written: bool = False
) -> DataFrame:
    """Build a candidate listing per id-based request, setting `fault` if price conversion fails."""
    exchanges = ledger.stock_exchange.select(
        "stock_ex_id", F.col("currency_id").alias("to_currency_id")
    )
    rates = ledger.currency_conversion.withColumnRenamed(
        "from_currency_id", "currency_id"
    )
    is_legacy = F.lit(as_written)
    rate = F.round("exchange_rate", 2) if as_written else F.col("exchange_rate")
    price = F.round(F.col("starting_price") * rate, MONEY.scale)
    rejection_reason = (
        F.when(F.col("issuer_id").isNull(), NOT_FOUND)
        .when(is_legacy & (F.abs("starting_price") >= LEGACY_LIMIT), OVERFLOW)
        .when(rate.isNull(), NOT_FOUND)
        .when(is_legacy & (F.abs(rate) >= LEGACY_LIMIT), OVERFLOW)
        .when(price.isNotNull() & price.try_cast(MONEY).isNull(), OVERFLOW)
    )
    return (
        with_issuer.join(exchanges, "stock_ex_id", "left")
        .join(rates, ["currency_id", "to_currency_id"], "left")
        .withColumns(
            {
                "fault": rejection_reason,
                "price": price.try_cast(MONEY),
                "time_start": timestamp_ntz_literal(as_of),
            }
        )
        .select("request_id", "fault", *_LISTING_COLUMNS)
    )


def create_listings(ledger: Ledger, proposed: DataFrame) -> ChangeSet:
    """Create a listing from the first valid candidate for each unlisted (stock, exchange) pair."""
    existing_listings = ledger.stock_listing.select(
        *LISTING_KEY, F.lit(True).alias("listed")
    )
    proposed = materialize(proposed.join(existing_listings, LISTING_KEY, "left"))
    flagged = flag_preceded_requests(
        proposed, LISTING_KEY, valid=F.col("fault").isNull()
    )
    duplicate_status = F.when(F.col("listed") | F.col("preceded"), DUPLICATE)
    outcomes = finalize_outcomes(
        flagged.withColumn(
            "status", F.coalesce(duplicate_status, "fault", F.lit(APPLIED))
        ),
        _LISTING_COLUMNS,
    )
    new_listings = outcomes.filter(is_applied())
    return ChangeSet(
        outcomes, {"stock_listing": new_listings, "stock_price": new_listings}
    )
