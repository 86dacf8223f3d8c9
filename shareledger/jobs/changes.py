"""Jobs that apply change requests to a ledger.

Each is called as `job(spark, ledger_dir, out_dir=None, as_of=RUN_TIME, requests_dir=None)`. It
reads requests of its kind from the ledger's queue, or from Parquet files with the same columns in
`requests_dir`. Each `request_id` is processed once per ledger, regardless of its source.

A job commits its changes, outcomes and rejections to the ledger in `out_dir`, which is initialized
from `ledger_dir` and may be the same directory. `as_of` is the run timestamp, and a job commits
once per timestamp. Unless documented otherwise, a job returns the outcome of each request.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shareledger.changes import compound, holders, listings, splits, stocks
from shareledger.changes.changeset import ChangeSet, Run
from shareledger.changes.flotation import process_company_listings
from shareledger.changes.journal import replay_journal
from shareledger.jobs.defaults import RUN_TIME
from shareledger.plans.positions import stock_stats
from shareledger.sources.ledger import (
    Ledger,
    read_all_requests,
    compact_appended_rows,
    open_writable_store,
    filter_pending_requests,
)
from shareledger.sources.schemas import OUTCOMES, SchemaError, conform_to_schema
from shareledger.sources.scratch import resolve_output_folder
from shareledger.sources.store import Store


def _load_requests(
    spark: SparkSession, ledger_dir: str, requests_dir: str | None
) -> DataFrame:
    if requests_dir is None:
        return read_all_requests(spark, ledger_dir)
    requests_df = spark.read.parquet(str(requests_dir))
    if missing := {"request_id", "kind"} - set(requests_df.columns):
        raise SchemaError(
            f"the requests in {requests_dir} lack {' and '.join(sorted(missing))}"
        )
    return conform_to_schema("ledger_request", requests_df)


def _change_job(work: Callable[[Run], DataFrame]) -> Callable[..., DataFrame]:
    """Wrap `work` in a function with the standard change job signature."""

    def job(
        spark: SparkSession,
        ledger_dir: str,
        *,
        out_dir: str | None = None,
        as_of: datetime = RUN_TIME,
        requests_dir: str | None = None,
    ) -> DataFrame:
        requests_df = _load_requests(spark, ledger_dir, requests_dir)
        return work(
            Run(open_writable_store(spark, ledger_dir, out_dir), requests_df, as_of)
        )

    job.__name__, job.__qualname__, job.__doc__ = (
        work.__name__,
        work.__qualname__,
        work.__doc__,
    )
    return job


def _apply_as_of(
    run: Run,
    kind: str,
    change: Callable[..., ChangeSet],
    result_table: str = OUTCOMES,
    **mode: bool,
) -> DataFrame:
    return run.apply(
        kind, [kind], partial(change, as_of=run.as_of, **mode), result_table, **mode
    )


def _book_trades(
    run: Run, kind: str, change: Callable[..., ChangeSet], **mode: bool
) -> DataFrame:
    return _apply_as_of(run, kind, change, "trade", **mode).select(
        "trade_id",
        "request_id",
        "stock_id",
        "transaction_time",
        "shares",
        "buyer_id",
        "seller_id",
    )


@_change_job
def register_direct_holders(run: Run) -> DataFrame:
    """Register individuals as shareholders with new IDs. These requests are never rejected."""
    kind = "register_holder"
    return run.apply(kind, [kind], holders.register_direct_holders).drop("status")


@_change_job
def register_companies(run: Run) -> DataFrame:
    """Register companies as shareholders with new IDs."""
    return run.apply(
        "register_company", ["register_company"], holders.register_companies
    )


@_change_job
def remove_direct_holders(run: Run) -> DataFrame:
    """Delete direct holders by name and return the remaining ones."""
    kind = "remove_holder"
    return run.apply(kind, [kind], holders.remove_direct_holders, "direct_holder")


@_change_job
def assign_stock(run: Run) -> DataFrame:
    """Assign a new stock to each requested company, replacing any existing stock."""
    return _apply_as_of(run, "assign_stock", stocks.assign_stock)


@_change_job
def declare_stock(run: Run) -> DataFrame:
    """Create a stock for each requested company, skipping those that already have one."""
    return _apply_as_of(run, "declare_stock", stocks.declare_stock)


@_change_job
def list_stock_at_price(run: Run) -> DataFrame:
    """List stocks on exchanges at a specified opening price."""
    return _apply_as_of(run, "list_at_price", listings.list_stock_at_price)


@_change_job
def list_stock_converted(run: Run) -> DataFrame:
    """List stocks on exchanges at their starting price, converted to the exchange's currency."""
    return _apply_as_of(run, "list_converted", listings.list_stock_converted)


@_change_job
def list_stock_converted_as_written(run: Run) -> DataFrame:
    """List stocks using the legacy system's two-decimal exchange rates and overflow limit."""
    return _apply_as_of(
        run, "list_converted", listings.list_stock_converted, as_written=True
    )


@_change_job
def split_stock(run: Run) -> DataFrame:
    """Apply stock splits and return the trades that book each holder's additional shares."""
    return _book_trades(run, "split", splits.split_stock)


@_change_job
def split_stock_as_written(run: Run) -> DataFrame:
    """Apply stock splits with legacy behavior and return the new trades."""
    return _book_trades(run, "split", splits.split_stock, as_written=True)


@_change_job
def reverse_split(run: Run) -> DataFrame:
    """Apply reverse splits and return the trades that book each holder's share reduction."""
    return _book_trades(run, "reverse_split", splits.reverse_split)


@_change_job
def reverse_split_as_written(run: Run) -> DataFrame:
    """Apply reverse splits with legacy behavior and return the new trades."""
    return _book_trades(run, "reverse_split", splits.reverse_split, as_written=True)


@_change_job
def compound_splits(run: Run) -> DataFrame:
    """Apply splits and reverse splits sequentially, compounding their effects."""
    change = partial(compound.compound_splits, as_of=run.as_of)
    return run.apply("split+reverse_split", ["split", "reverse_split"], change)


@_change_job
def company_flotation(run: Run) -> DataFrame:
    """Register companies, create and list their stocks, and return the new companies' listings."""
    return process_company_listings(run)


@_change_job
def request_journal_replay(run: Run) -> DataFrame:
    """Replay requests of all kinds in request order, applying each to the updated ledger state."""
    return replay_journal(run)


def ledger_roundtrip(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = RUN_TIME,
    requests_dir: str | None = None,
) -> DataFrame:
    """Save a full copy of the ledger, commit the splits to it, and return its stock statistics.

    Split trades are compacted into the copy's `trade.parquet` so any Parquet reader can see them.
    """
    source_store = Store(spark, ledger_dir)
    copy_dir = resolve_output_folder(spark, out_dir)
    Ledger.in_store(source_store).save(copy_dir)
    requests_df = filter_pending_requests(
        source_store, _load_requests(spark, ledger_dir, requests_dir)
    )
    _book_trades(
        Run(copy_store := Store(spark, copy_dir), requests_df, as_of),
        "split",
        splits.split_stock,
    )
    compact_appended_rows(copy_store, "trade")
    return stock_stats(Ledger.load(spark, copy_dir, validate=True))
