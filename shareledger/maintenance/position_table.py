"""A materialized positions table, updated incrementally without rescanning the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shareledger.plans.positions import POSITION_KEY, movements
from shareledger.sources.folded import AggregateTable
from shareledger.sources.scratch import short_lived_scratch
from shareledger.sources.store import Store

_POSITION_SCHEMA = "shareholder_id bigint, stock_id bigint, shares decimal(28,4), last_trade_time timestamp_ntz"


class PositionTable:
    """A table of non-zero positions and their latest trade times, stored in `folder`.

    Positions that return to zero stay in storage and are filtered out on read. This preserves the
    latest trade time if a late-arriving trade reopens one, so the result matches a full rebuild
    regardless of batch order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder)
        self._totals = AggregateTable(
            self._store,
            "positions",
            _POSITION_SCHEMA,
            POSITION_KEY,
            shares=F.sum("shares"),
            last_trade_time=F.max("last_trade_time"),
        )

    def read(self) -> DataFrame:
        """Return the current snapshot. It stays readable through the next merge, but not beyond."""
        return self._totals.read().filter(F.col("shares") != 0)

    def merge(self, batch_name: str, trades: DataFrame) -> None:
        """Atomically insert, update and delete the positions affected by a batch of trades.

        Cost scales with the batch size rather than the table size. Merges are idempotent per
        `batch_name`, so a redelivered batch is a no-op.
        """
        if self._store.has_commit(batch_name):
            return
        legs = movements(trades).withColumns(
            {
                "shares": F.col("share_change"),
                "last_trade_time": F.col("transaction_time"),
            }
        )
        with short_lived_scratch(self._store.spark):
            self._store.commit(batch_name, partitions=self._totals.add(legs))
