"""Sessionization of each shareholder's streaming trades.

A trade can arrive arbitrarily late and merge two sessions into one. Spark's built-in session
windows would need a watermark that drops such trades, so sessions are kept in a table instead.
They are split at midnight for storage, so that a batch only rewrites the days of its trades, and
merged on read.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.functions.decimals import SHARE_TOTAL
from shareledger.functions.times import day_of, time_bucket
from shareledger.operators.spread import repartition_by_row_count
from shareledger.plans.positions import movements
from shareledger.plans.selections import on_exchange_trades
from shareledger.sources.ledger import Ledger
from shareledger.sources.partitioned import PartitionedTable
from shareledger.sources.store import PARTITION
from shareledger.streaming.base import StoreJob

_SESSION_SCHEMA = (
    "shareholder_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "trades bigint, shares decimal(28,4)"
)
# Target number of incoming trades per hash bucket when a partition is split by shareholder.
_PART_ROWS = 300_000
_SESSION_COLUMNS = [
    "shareholder_id",
    "session_start",
    "session_end",
    "trades",
    "shares",
]


class TradingSessions(StoreJob):
    """Maintains each holder's sessions: runs of on-exchange trades at most `gap_minutes` apart."""

    def __init__(self, ledger: Ledger, out_dir: str, gap_minutes: int = 30):
        super().__init__(ledger, out_dir)
        self.gap_minutes = gap_minutes
        self._gap = timedelta(minutes=gap_minutes)
        self.keep_to("session gap", minutes=gap_minutes)
        self.pieces = PartitionedTable(
            self.store,
            "sessions",
            _SESSION_SCHEMA,
            ["shareholder_id"],
            day_of("session_start"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return movements(on_exchange_trades(stream_df)).select(
            "shareholder_id",
            *[
                F.col("transaction_time").alias(bound)
                for bound in ("session_start", "session_end")
            ],
            F.lit(1).alias("trades"),
            "shares",
        )

    def commit(self, batch_df: DataFrame, commit_name: str) -> None:
        counts = dict(
            self.pieces.with_partition(batch_df).groupBy(PARTITION).count().collect()
        )
        partitions = list(counts)
        stored = self.pieces.read(partitions)
        sessions = self.pieces.with_partition(stored.unionByName(batch_df))
        num_buckets = math.ceil(max(counts.values(), default=1) / _PART_ROWS)
        sessions = sessions.withColumns(
            {
                "day": day_of("session_start"),
                "part": F.pmod(F.hash("shareholder_id"), F.lit(num_buckets)),
            }
        )
        # Pre-aggregation, merging and writing share one shuffle, so a task holds its rows twice.
        keys = [F.col(PARTITION), F.col("day"), F.col("part")]
        shuffled = repartition_by_row_count(
            sessions, 2 * (sum(counts.values()) + stored.count()), *keys
        )
        # A time bucket as long as the gap cannot contain a session break. Pre-aggregating by bucket
        # leaves only a few rows per day to merge, even for the most active trader.
        aggregated = _merge_sessions(
            shuffled, *keys, time_bucket("session_start", self.gap_minutes)
        )
        updates = self.pieces.as_partitions(
            self._linked(aggregated, *keys), partitions, gathered=True
        )
        self.store.commit(commit_name, partitions=updates)

    def result(self) -> DataFrame:
        sessions = self.pieces.read()
        start = F.col("session_start")
        end = F.col("session_end")
        near_midnight = day_of(start - self._gap) != day_of(end + self._gap)
        return sessions.filter(~near_midnight).unionByName(
            self._linked(sessions.filter(near_midnight))
        )

    def _linked(self, sessions: DataFrame, *keys: Column) -> DataFrame:
        """Merge each holder's partial sessions that are at most the session gap apart."""
        window = Window.partitionBy("shareholder_id", *keys).orderBy("session_start")
        previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = previous_end.isNull() | (
            F.col("session_start") > previous_end + self._gap
        )
        numbered = sessions.withColumn("opens", is_new_session).withColumn(
            "session_number", F.count_if("opens").over(window)
        )
        return _merge_sessions(numbered, *keys, F.col("session_number")).select(
            *_SESSION_COLUMNS
        )


def _merge_sessions(sessions: DataFrame, *keys: Column) -> DataFrame:
    return sessions.groupBy("shareholder_id", *keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("trades").alias("trades"),
        F.sum("shares").cast(SHARE_TOTAL).alias("shares"),
    )
