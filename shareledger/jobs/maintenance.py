"""Table maintenance jobs.

Correction jobs commit the corrected table to the ledger in `out_dir`, which is initialized from
`ledger_dir` and may be the same directory. Corrections are idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shareledger.changes.ids import build_used_id_records
from shareledger.jobs.defaults import CLOSING_DATE
from shareledger.maintenance import (
    period_close,
    price_history,
    register,
    repairs,
    trade_files,
)
from shareledger.maintenance.position_table import PositionTable
from shareledger.maintenance.request_feed import RequestFeedLoad
from shareledger.maintenance.versions import AuditTrail
from shareledger.plans.namesakes import duplicate_direct_holders
from shareledger.sources.files import Location
from shareledger.sources.ledger import Ledger, open_writable_store
from shareledger.sources.schemas import SCHEMAS
from shareledger.sources.scratch import materialize, resolve_output_folder
from shareledger.sources.store import Store


def double_booked_trades(
    spark: SparkSession, ledger_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate trades that were rebooked under a new ID and return the removed duplicates."""
    store = open_writable_store(spark, ledger_dir, out_dir)
    ledger = Ledger.in_store(store)
    duplicates_df = materialize(repairs.double_booked_trades(ledger))
    deduped_df = repairs.remove_trades(ledger.trade, duplicates_df)
    _overwrite_tables(
        store,
        "double-bookings",
        {"removed_trade": duplicates_df},
        {"trade": deduped_df},
    )
    return duplicates_df


def split_counterparty_repair(
    spark: SparkSession, ledger_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Restore the issuer as counterparty on legacy split trades and return the repaired rows."""
    store = open_writable_store(spark, ledger_dir, out_dir)
    ledger = Ledger.in_store(store)
    repairs_df = materialize(repairs.repaired_split_trades(ledger))
    corrected_df = repairs.apply_repairs(ledger.trade, repairs_df)
    _overwrite_tables(
        store, "split-repairs", {"repaired_trade": repairs_df}, {"trade": corrected_df}
    )
    return repairs_df.select(
        "trade_id", "stock_id", "side", "shares", "buyer_id", "seller_id"
    )


def price_history_merge(
    spark: SparkSession, ledger_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update each listing's price history from its latest trade and return the merged history."""
    store = open_writable_store(spark, ledger_dir, out_dir)
    merged_df = price_history.merged_price_history(Ledger.in_store(store))
    _overwrite_tables(store, "price-history", {}, {"stock_price": merged_df})
    return Ledger.in_store(store).stock_price


def ledger_period_close(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    closing: date = CLOSING_DATE,
) -> DataFrame:
    """Archive trades before the closing date, carry positions forward and return active trades."""
    store = open_writable_store(spark, ledger_dir, out_dir)
    archived_df, active_df = period_close.close_period(Ledger.in_store(store), closing)
    if not archived_df.isEmpty():
        _overwrite_tables(
            store,
            "close",
            {period_close.ARCHIVE_TABLE: archived_df},
            {"trade": active_df},
        )
    return Ledger.in_store(store).trade


def remove_holders_by_id(
    spark: SparkSession, ledger_dir: str, *, ids_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the holders whose `shareholder_id` appears in the Parquet files in `ids_dir`."""
    store = open_writable_store(spark, ledger_dir, out_dir)
    revision = register.remove_holders(
        Ledger.in_store(store), spark.read.parquet(str(ids_dir))
    )
    return _commit_revision(store, register.REMOVED_HOLDERS, revision)


def merge_duplicate_holders(
    spark: SparkSession, ledger_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate direct holders and return the mapping from duplicate to surviving holder."""
    store = open_writable_store(spark, ledger_dir, out_dir)
    ledger = Ledger.in_store(store)
    revision = register.merge_people(ledger, duplicate_direct_holders(ledger))
    return _commit_revision(store, register.MERGED_HOLDERS, revision)


def issued_holder_ids(spark: SparkSession, changed_dir: str) -> DataFrame:
    """List the holder IDs allocated in a ledger directory and the current status of each."""
    return register.issued_holder_ids(Store(spark, changed_dir))


def _commit_revision(store: Store, log: str, revision: register.Revision) -> DataFrame:
    return store.read_commit(
        _overwrite_tables(store, log, {log: revision.report}, revision.tables), log
    )


def _overwrite_tables(
    store: Store,
    job_name: str,
    logs: dict[str, DataFrame],
    tables: dict[str, DataFrame],
) -> str:
    """Overwrite the given tables in a single commit and return the commit name."""
    commit_name = f"{job_name}-{store.version}"
    store.commit(
        commit_name,
        logs | build_used_id_records(Ledger.in_store(store), tables),
        tables,
    )
    return commit_name


def ledger_version_diff(
    spark: SparkSession, older_dir: str, *, newer_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a row-level diff of two ledger versions and return the changed keys."""
    older, newer = (
        Ledger.load(spark, path, validate=True) for path in (older_dir, newer_dir)
    )
    return AuditTrail.between(
        older, newer, resolve_output_folder(spark, out_dir)
    ).summary(newer)


def load_request_feed(
    spark: SparkSession, files_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Enqueue requests from a directory's new JSON files and return all requests queued so far."""
    loader = RequestFeedLoad(Ledger.of(spark), resolve_output_folder(spark, out_dir))
    return loader.catch_up(trade_files.read_line_stream(spark, files_dir))


def load_trade_files(
    spark: SparkSession, files_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load trades from a directory of text files and return all loaded trades."""
    loader = trade_files.TradeFileLoad(
        Ledger.of(spark), resolve_output_folder(spark, out_dir)
    )
    return loader.catch_up(trade_files.read_line_stream(spark, files_dir))


def merge_positions(
    spark: SparkSession, batch_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Idempotently merge a Parquet batch of trades into the position table and return the table."""
    table = PositionTable(spark, resolve_output_folder(spark, out_dir))
    table.merge(
        str(Location(spark, batch_dir)),
        spark.read.schema(SCHEMAS["trade"]).parquet(batch_dir),
    )
    return table.read()
