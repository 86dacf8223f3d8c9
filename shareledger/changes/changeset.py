"""Represent and commit the ledger changes produced by a batch of requests."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.changes.ids import build_used_id_records
from shareledger.changes.requests import APPLIED, SKIPPED, filter_by_kind
from shareledger.sources.ledger import Ledger, filter_pending_requests
from shareledger.sources.schemas import OUTCOMES, conform_to_schema
from shareledger.sources.store import Store

REJECTED = "rejected"


@dataclass(frozen=True)
class ChangeSet:
    """Uncommitted changes produced by a batch of requests.

    Attributes:
        outcomes: One row per request, with its `request_id`, `status` and detail columns.
        append: Rows to append to each ledger table; missing columns default to null. Each row is
            stored with its originating `request_id`, which is not part of the table schema.
        replace: Full replacement contents for each table with updated or deleted rows.
        records: Additional audit tables stored alongside the change.
    """

    outcomes: DataFrame
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    records: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def rejected(self) -> DataFrame:
        """The `request_id` and `reason` of each rejected request."""
        rejections = self.outcomes.filter(~F.col("status").isin(APPLIED, SKIPPED))
        return rejections.select("request_id", F.col("status").alias("reason"))

    def apply_to(self, ledger: Ledger) -> Ledger:
        """Return a ledger with the changes applied, without writing to storage."""
        appends = _conform_tables(self.append)
        updated = {
            table: ledger[table].unionByName(df) for table, df in appends.items()
        }
        return ledger.with_tables(**updated, **_conform_tables(self.replace))

    def commit_to(self, store: Store, name: str, **notes) -> None:
        """Atomically commit the changes, outcomes and rejections to a ledger directory."""
        logs = {OUTCOMES: self.outcomes, REJECTED: self.rejected}
        appends = _conform_tables(self.append, "request_id")
        store.commit(
            name,
            {**appends, **self.records, **logs},
            _conform_tables(self.replace),
            notes=notes,
        )


def _conform_tables(
    tables: Mapping[str, DataFrame], *extra_columns: str
) -> dict[str, DataFrame]:
    return {
        name: conform_to_schema(name, df, *extra_columns) for name, df in tables.items()
    }


@dataclass(frozen=True)
class Run:
    """A batch run that applies a subset of `requests` to the ledger in `store` at time `as_of`."""

    store: Store
    requests: DataFrame
    as_of: datetime

    def apply(
        self,
        step: str,
        kinds: Sequence[str],
        change: Callable[[Ledger, DataFrame], ChangeSet],
        output_table: str = OUTCOMES,
        as_written: bool = False,
    ) -> DataFrame:
        """Commit `change` for pending requests of the given kinds and return its `output_table`.

        Idempotent: rerunning a committed step returns its previous result. Raises `ValueError` if
        the step was committed in a different `as_written` mode or new requests have since arrived.
        """
        commit_name = self._commit_name(step)
        pending = filter_pending_requests(
            self.store, filter_by_kind(self.requests, *kinds)
        )
        if not self.store.has_commit(commit_name):
            changeset = change(ledger := Ledger.in_store(self.store), pending)
            records = {
                **changeset.records,
                **build_used_id_records(ledger, changeset.replace),
            }
            replace(changeset, records=records).commit_to(
                self.store, commit_name, as_written=as_written
            )
        elif self.store.notes(commit_name).get("as_written", as_written) != as_written:
            raise ValueError(
                f"{self.store.folder} has {commit_name} in the other mode; use another folder"
            )
        elif not pending.isEmpty():
            raise ValueError(
                f"requests have come since {commit_name}; apply them with a later as_of"
            )
        return self.written(step, output_table)

    def written(self, step: str, table: str) -> DataFrame:
        """Return the rows that a step of this run wrote to `table`."""
        return self.store.read_commit(self._commit_name(step), table)

    def _commit_name(self, step: str) -> str:
        job, separator, stage = step.partition("/")
        return f"{job}@{self.as_of.isoformat()}{separator}{stage}"
