"""Register people and companies as shareholders, and delete direct holders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.changes.changeset import ChangeSet
from shareledger.changes.ids import get_max_id
from shareledger.changes.requests import (
    AMBIGUOUS,
    APPLIED,
    deduplicate_requests,
    is_applied,
    join_unique_match,
    finalize_outcomes,
)
from shareledger.operators.joins import join_summary
from shareledger.sources.ledger import Ledger
from shareledger.sources.schemas import COMPANY, DIRECT_HOLDER

PERSON_NAME_COLUMNS = ["first_name", "last_name"]


def register_direct_holders(
    ledger: Ledger, requests: DataFrame, after: int | None = None
) -> ChangeSet:
    """Register one person per request (`first_name`, `last_name`), without deduplicating by name.

    If the maximum shareholder id in use is already known, pass it as `after` to skip the lookup.
    """
    after = get_max_id(ledger, "shareholder_id") if after is None else after
    detail_columns = ["shareholder_id", "type", *PERSON_NAME_COLUMNS]
    outcomes = finalize_outcomes(
        validate_person_requests(requests), detail_columns, "shareholder_id", after
    )
    return ChangeSet(
        outcomes,
        {"shareholder": outcomes, "direct_holder": build_direct_holder_rows(outcomes)},
    )


def register_companies(ledger: Ledger, requests: DataFrame) -> ChangeSet:
    """Register one company, with no stock, per request (`company_name`, `city`, `country`).

    An unknown location leaves `place_id` null. A request that matches multiple places is rejected.
    """
    validated = validate_company_requests(ledger, requests)
    max_id = get_max_id(ledger, "shareholder_id")
    detail_columns = ["shareholder_id", "type", "company_name", "place_id"]
    finalized = finalize_outcomes(
        validated, detail_columns, "shareholder_id", max_id, always=["company_name"]
    )
    applied = finalized.filter(is_applied())
    outcomes = finalized.drop("type").withColumnRenamed("shareholder_id", "company_id")
    return ChangeSet(
        outcomes, {"shareholder": applied, "company": build_company_rows(applied)}
    )


def remove_direct_holders(ledger: Ledger, requests: DataFrame) -> ChangeSet:
    """Delete all direct holders whose `first_name` and `last_name` exactly match a request.

    Their shareholder rows and trades are retained so that positions still reconcile.
    """
    removals = deduplicate_requests(requests, *PERSON_NAME_COLUMNS)
    # Deduplicate the join keys: unlike the left side, the right side of this join cannot be split.
    names = removals.select(*PERSON_NAME_COLUMNS).distinct()
    remaining = join_summary(
        ledger.direct_holder, names, PERSON_NAME_COLUMNS, "left_anti"
    )
    return ChangeSet(
        removals.withColumn("status", F.lit(APPLIED)),
        replace={"direct_holder": remaining},
    )


def validate_person_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate person registration requests and add `status` and shareholder `type`."""
    people = deduplicate_requests(requests, *PERSON_NAME_COLUMNS)
    return people.withColumns({"status": F.lit(APPLIED), "type": F.lit(DIRECT_HOLDER)})


def validate_company_requests(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Deduplicate company registration requests; add `status`, shareholder `type`, `place_id`."""
    companies = deduplicate_requests(requests, "company_name", "city", "country")
    status = F.when(F.col("places") > 1, AMBIGUOUS).otherwise(APPLIED)
    return join_unique_match(
        companies, ledger.place, ["city", "country"], "places"
    ).withColumns({"status": status, "type": F.lit(COMPANY)})


def build_direct_holder_rows(registered: DataFrame) -> DataFrame:
    """Build `direct_holder` rows from finalized registrations."""
    people = registered.filter(F.col("type") == DIRECT_HOLDER)
    return people.withColumnRenamed("shareholder_id", "direct_holder_id")


def build_company_rows(registered: DataFrame) -> DataFrame:
    """Build `company` rows from finalized registrations."""
    companies = registered.filter(F.col("type") == COMPANY)
    return companies.withColumnsRenamed(
        {"shareholder_id": "company_id", "company_name": "name"}
    )
