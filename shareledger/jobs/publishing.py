"""Jobs that publish plain Parquet datasets for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shareledger.jobs.defaults import HOME_EXCHANGE
from shareledger.operators.joins import union_all
from shareledger.plans import audits, ownership, positions, trading
from shareledger.sources.feeds import BATCH_BYTES
from shareledger.sources.files import write_missing_tables
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize, resolve_output_folder
from shareledger.streaming.activity import ActiveTraders


def _build_standard_reports(ledger: Ledger, exchange_name: str) -> dict[str, DataFrame]:
    balances_df = materialize(positions.balances(ledger.trade))
    return {
        "current_positions": positions.current_positions(ledger, balances_df),
        "stock_stats": positions.stock_stats(ledger, balances_df),
        "authorized_utilization": ownership.authorized_utilization(ledger, balances_df),
        "direct_holder_ownership": ownership.direct_holder_ownership(
            ledger, balances_df
        ),
        "company_cross_holdings": ownership.company_cross_holdings(ledger, balances_df),
        "block_trades": trading.block_trades(ledger),
        "last_trade_per_listing": trading.last_trade_per_listing(ledger),
        "largest_trade_by_shares": trading.largest_trade_by_shares(ledger),
        "largest_trade_by_value": trading.largest_trade_by_value(ledger),
        "most_traded_stock": trading.most_traded_stock(ledger),
        "top_stock_per_exchange": trading.top_stock_per_exchange(ledger),
        "trades_on_exchange": trading.trades_on_exchange(ledger, exchange_name),
    }


def report_batch_run(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    exchange_name: str = HOME_EXCHANGE,
) -> DataFrame:
    """Publish the twelve standard reports to separate directories and return their row counts.

    Each report is published atomically, and a restart writes only the missing reports. An output
    directory containing reports from another ledger or an earlier version of this one is rejected.
    """
    ledger = Ledger.load(spark, ledger_dir, validate=True)
    out_dir = resolve_output_folder(spark, out_dir)
    fingerprint = f"{ledger.identity} {exchange_name}"
    published = write_missing_tables(
        spark, _build_standard_reports(ledger, exchange_name), out_dir, fingerprint
    )
    return union_all(
        report_df.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"))
        for name, report_df in published.items()
    )


def ledger_scan(
    spark: SparkSession, ledger_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate all eleven table schemas, export the tables and profile the exported columns."""
    out_dir = resolve_output_folder(spark, out_dir)
    Ledger.load(spark, ledger_dir, validate=True).save(out_dir)
    return audits.column_profile(Ledger.load(spark, out_dir))


def approx_active_traders(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Merge new trades into daily per-exchange sketches and estimate monthly active traders."""
    job = ActiveTraders(
        Ledger.load(spark, ledger_dir), resolve_output_folder(spark, out_dir)
    )
    return job.backfill(ledger_dir, batch_bytes)
