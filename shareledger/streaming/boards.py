"""Incrementally updated tables of the latest prices and the daily volume leaders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.functions.times import day_of
from shareledger.operators.ranking import filter_to_max
from shareledger.plans.selections import LISTING_KEY, on_exchange_trades
from shareledger.sources.folded import UpsertTable
from shareledger.sources.ledger import Ledger
from shareledger.sources.partitioned import PartitionedTable
from shareledger.sources.scratch import materialize
from shareledger.streaming.base import StoreJob

_EXCHANGE_DAY = ["stock_ex_id", "trade_date"]
_VOLUME_KEY = [*_EXCHANGE_DAY, "stock_id"]


class LatestPrices(StoreJob):
    """Maintains the latest non-null price per stock and exchange, handling duplicate and late rows.

    Rows rank by latest start, then latest end (open-ended rows first), then highest price.
    """

    source_tables = ("stock_price",)
    stateful = True

    def __init__(self, ledger: Ledger, out_dir: str):
        super().__init__(ledger, out_dir)
        schema = (
            "stock_id bigint, stock_ex_id bigint, price decimal(18,2), "
            "time_start timestamp_ntz, time_end timestamp_ntz"
        )
        self.board = UpsertTable(self.store, "price_board", schema, LISTING_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_open = F.col("time_end").isNull().alias("is_open")
        return (
            stream_df.filter(F.col("price").isNotNull())
            .groupBy(*LISTING_KEY)
            .agg(
                F.max(F.struct("time_start", is_open, "time_end", "price")).alias(
                    "newest"
                )
            )
            .select(*LISTING_KEY, "newest.*")
        )

    def commit(self, batch_df: DataFrame, commit_name: str) -> None:
        self.store.commit(commit_name, partitions=self.board.upsert(batch_df))

    def result(self) -> DataFrame:
        return self.board.read()


class DailyVolumeLeaders(StoreJob):
    """Maintains the stocks with the highest volume per exchange and day, including ties.

    A correction with negative shares can make a stock outside the batch the new leader, so all
    volumes are stored and the days affected by a batch are re-ranked.
    """

    def __init__(self, ledger: Ledger, out_dir: str):
        super().__init__(ledger, out_dir)
        schema = (
            "stock_ex_id bigint, trade_date date, stock_id bigint, "
            "shares decimal(28,4), trades bigint"
        )
        self.volumes, self.leaders = (
            PartitionedTable(
                self.store, table, schema, ["stock_ex_id"], F.col("trade_date")
            )
            for table in ("volumes", "leaders")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        trades = on_exchange_trades(stream_df).withColumn(
            "trade_date", day_of("transaction_time")
        )
        return trades.select(*_VOLUME_KEY, "shares", F.lit(1).alias("trades"))

    def commit(self, batch_df: DataFrame, commit_name: str) -> None:
        sums = [F.sum(column).alias(column) for column in ("shares", "trades")]
        deltas = materialize(batch_df.groupBy(*_VOLUME_KEY).agg(*sums), self.spark)
        partitions = self.volumes.touched_by(deltas)
        volumes = materialize(
            self.volumes.read(partitions)
            .unionByName(deltas)
            .groupBy(*_VOLUME_KEY)
            .agg(*sums)
        )
        leaders = self.leaders.as_partitions(
            filter_to_max(volumes, "shares", _EXCHANGE_DAY), partitions
        )
        self.store.commit(
            commit_name,
            partitions=self.volumes.as_partitions(volumes, partitions) | leaders,
        )

    def result(self) -> DataFrame:
        return self.leaders.read()
