"""Entry points that backfill streaming jobs from ledger tables and return the published output.

Each runs one query that processes the table's files in micro-batches of about `batch_bytes` and
writes to `out_dir`. Reruns process only newly added files. To consume a live feed, start the job
class with your own streaming DataFrame.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shareledger.sources.feeds import BATCH_BYTES
from shareledger.sources.ledger import Ledger, open_writable_store
from shareledger.sources.scratch import resolve_output_folder
from shareledger.streaming.balances import AuthorizedHeadroom, Positions
from shareledger.streaming.base import StreamJob
from shareledger.streaming.boards import DailyVolumeLeaders, LatestPrices
from shareledger.streaming.halts import TradingHalts
from shareledger.streaming.intake import HolderRegistrations, TradeIngest
from shareledger.streaming.reactions import BlockPriceReactions
from shareledger.streaming.sessions import TradingSessions
from shareledger.streaming.stale_quotes import ALLOWED_DAYS, StaleQuotes
from shareledger.streaming.surveillance import BlockTrades, RoundTrips
from shareledger.streaming.volume import VolumeAlerts


def _backfill(
    job: type[StreamJob],
    spark: SparkSession,
    ledger_dir: str,
    out_dir: str | None,
    batch_bytes: int,
) -> DataFrame:
    stream_job = job(
        Ledger.load(spark, ledger_dir), resolve_output_folder(spark, out_dir)
    )
    return stream_job.backfill(ledger_dir, batch_bytes)


def stream_trade_ingest(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Validate incoming trades against reference data; load valid ones and quarantine the rest."""
    return _backfill(TradeIngest, spark, ledger_dir, out_dir, batch_bytes)


def stream_positions(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update each holder's positions as trades arrive."""
    return _backfill(Positions, spark, ledger_dir, out_dir, batch_bytes)


def stream_authorized_headroom(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track how many more shares each company is authorized to issue."""
    return _backfill(AuthorizedHeadroom, spark, ledger_dir, out_dir, batch_bytes)


def stream_block_trades(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Publish a notification for each incoming block trade."""
    return _backfill(BlockTrades, spark, ledger_dir, out_dir, batch_bytes)


def stream_daily_volume_leaders(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track each exchange's top stock by daily volume, updating it for late-arriving trades."""
    return _backfill(DailyVolumeLeaders, spark, ledger_dir, out_dir, batch_bytes)


def stream_latest_prices(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a table of the latest quoted price per stock and exchange."""
    return _backfill(LatestPrices, spark, ledger_dir, out_dir, batch_bytes)


def stream_trading_sessions(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize incoming trades by holder."""
    return _backfill(TradingSessions, spark, ledger_dir, out_dir, batch_bytes)


def stream_round_trips(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Alert on round-trip trades of the same shares between two holders within an hour."""
    return _backfill(RoundTrips, spark, ledger_dir, out_dir, batch_bytes)


def stream_holder_registrations(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply streamed direct holder registrations to the ledger in `out_dir` exactly once."""
    target_dir = str(open_writable_store(spark, ledger_dir, out_dir).folder)
    job = HolderRegistrations(Ledger.load(spark, target_dir), target_dir)
    return job.backfill(ledger_dir, batch_bytes)


def stream_volume_alerts(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Alert on high volume per stock in a one-hour sliding window, including late trades."""
    return _backfill(VolumeAlerts, spark, ledger_dir, out_dir, batch_bytes)


def stream_block_price_reactions(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    price_batch_bytes: int | None = None,
) -> DataFrame:
    """Join incoming block trades to the prices quoted within a day after each trade.

    Each micro-batch reads about `batch_bytes` per feed; `price_batch_bytes` overrides it for prices.
    """
    job = BlockPriceReactions(
        Ledger.load(spark, ledger_dir), resolve_output_folder(spark, out_dir)
    )
    batch_sizes = {
        "trade": batch_bytes,
        "stock_price": price_batch_bytes or batch_bytes,
    }
    return job.backfill(ledger_dir, batch_sizes)


def stream_trading_halts(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Trigger a one-day trading halt on a 10 percent price move, revising it for late quotes."""
    return _backfill(TradingHalts, spark, ledger_dir, out_dir, batch_bytes)


def stream_stale_quotes(
    spark: SparkSession,
    ledger_dir: str,
    *,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    allowed_days: int = ALLOWED_DAYS,
) -> DataFrame:
    """Raise an alert when a listing's quote goes stale and resolve it when a new quote arrives."""
    max_quote_age = timedelta(days=allowed_days)
    job = StaleQuotes(
        Ledger.load(spark, ledger_dir),
        resolve_output_folder(spark, out_dir),
        max_quote_age,
    )
    return job.backfill(ledger_dir, batch_bytes)
