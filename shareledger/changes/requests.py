"""Ledger change requests and the validation shared by all request kinds.

An invalid request is recorded as rejected, with a reason, and never fails the batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shareledger.functions.text import empty_as_null
from shareledger.operators.joins import join_summary
from shareledger.operators.keys import assign_keys
from shareledger.sources.ledger import Ledger
from shareledger.sources.schemas import REQUEST_SCHEMA
from shareledger.sources.scratch import materialize

# Request statuses. All except APPLIED and SKIPPED are rejection reasons.
APPLIED = "applied"
SKIPPED = "skipped"
NOT_FOUND = "not_found"
AMBIGUOUS = "ambiguous"
DUPLICATE = "duplicate"
BAD_FACTOR = "bad_factor"
NO_HEADROOM = "no_headroom"
OVERFLOW = "overflow"


def is_applied() -> Column:
    return F.col("status") == APPLIED


def get_queued_requests(ledger: Ledger, *kinds: str) -> DataFrame:
    """Return the ledger's pending requests of the given kinds."""
    return filter_by_kind(ledger.ledger_request, *kinds)


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    return requests.filter(F.col("kind").isin(*kinds))


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select `request_id` and `columns`, cast them to the request schema and drop duplicates.

    Empty strings are normalized to null before deduplication.
    """

    def normalize_column(name: str) -> Column:
        data_type = REQUEST_SCHEMA[name].dataType
        return (empty_as_null(name) if data_type == StringType() else F.col(name)).cast(
            data_type
        )

    names = ["request_id", *columns]
    return requests.select(
        *[normalize_column(name).alias(name) for name in names]
    ).distinct()


def join_unique_match(
    requests: DataFrame, lookup: DataFrame, join_keys: Sequence[str], count_column: str
) -> DataFrame:
    """Left join `lookup` on `join_keys`, adding the number of matching rows as `count_column`.

    The other lookup columns are null unless exactly one row matches. The lookup is aggregated
    before the join, so duplicate keys never cause fan-out.
    """
    is_unique = F.count("*") == 1
    values = [
        F.when(is_unique, F.min(name)).alias(name)
        for name in lookup.columns
        if name not in join_keys
    ]
    candidates = lookup.groupBy(*join_keys).agg(
        F.count("*").alias(count_column), *values
    )
    return join_summary(requests, candidates, join_keys, "left").fillna(
        {count_column: 0}
    )


def flag_preceded_requests(
    requests: DataFrame, key_columns: Sequence[str], valid: Column
) -> DataFrame:
    """Add a `preceded` flag, true if a `valid` request with a lower id has the same `key_columns`.

    Keys containing a null never match. `requests` is scanned twice.
    """
    first_per_key = (
        requests.filter(valid)
        .groupBy(*key_columns)
        .agg(F.min("request_id").alias("first_claim"))
    )
    is_preceded = (F.col("first_claim") < F.col("request_id")).eqNullSafe(True)
    joined = join_summary(requests, first_per_key, key_columns, "left")
    return joined.withColumn("preceded", is_preceded).drop("first_claim")


def finalize_outcomes(
    validated: DataFrame,
    detail_columns: Sequence[str],
    id_column: str | None = None,
    max_id: int = 0,
    always: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Materialize each request's outcome: its id, `status` and `detail_columns`.

    Detail columns are null unless the request was applied, except for those listed in `always`.
    Applied requests get consecutive ids in `id_column`, in request order, starting at `max_id + 1`.
    Outcomes are computed once because they feed several tables. Pass `row_count`, if known, to
    avoid counting the requests.
    """
    if id_column:
        validated = assign_keys(
            validated, ["request_id"], max_id, id_column, is_applied(), row_count
        )
    output_columns = [
        name if name in always else F.when(is_applied(), F.col(name)).alias(name)
        for name in detail_columns
    ]
    return materialize(validated.select("request_id", "status", *output_columns))
