"""Company flotation workflow: registration, initial stock assignment and listing."""

from functools import partial

from pyspark.sql import DataFrame

from shareledger.changes.changeset import Run
from shareledger.changes.holders import register_companies
from shareledger.changes.listings import list_stock_at_price
from shareledger.changes.requests import is_applied
from shareledger.changes.stocks import assign_stock


def process_company_listings(run: Run) -> DataFrame:
    """Apply the queued company registrations, then stock assignments, then priced listings.

    Each stage sees earlier stages' changes and commits separately, so a restart resumes after the
    last completed stage. Returns one row per new listing of a newly registered company.
    """
    stages = [
        ("companies", "register_company", register_companies),
        ("stocks", "assign_stock", partial(assign_stock, as_of=run.as_of)),
        ("listings", "list_at_price", partial(list_stock_at_price, as_of=run.as_of)),
    ]
    registered, assigned, listed = [
        run.apply(f"flotation/{stage}", [kind], change).filter(is_applied())
        for stage, kind, change in stages
    ]
    return (
        registered.join(assigned, "company_id")
        .join(listed, "stock_id")
        .select(
            "company_id",
            "company_name",
            "place_id",
            "stock_id",
            "currency_id",
            "authorized",
            "stock_ex_id",
            "stock_symbol",
            "price",
        )
    )
