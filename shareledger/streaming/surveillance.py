"""Streaming trade surveillance: detect block trades and round trips.

A trade can arrive arbitrarily late and must still be matched with trades close to it in event time.
Spark's stream-stream joins would need a watermark that drops such trades, so the history is stored
in Parquet instead, partitioned by date, stock and holder pair. Each batch reads only the partitions
that could contain a match for its trades.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shareledger.functions.times import day_of, time_bucket
from shareledger.operators.joins import union_all
from shareledger.plans.selections import trades_between_distinct_holders, market_trades
from shareledger.plans.trading import block_trade_notices
from shareledger.sources.ledger import Ledger
from shareledger.sources.partitioned import PartitionedTable
from shareledger.sources.scratch import materialize
from shareledger.streaming.base import AppendJob, StoreJob

_ROUND_TRIP_KEY = ["stock_id", "shares", "seller_id", "buyer_id"]


class BlockTrades(AppendJob):
    """Appends a labelled notice for each block trade."""

    def rows(self, ledger: Ledger) -> DataFrame:
        return block_trade_notices(ledger)


class RoundTrips(StoreJob):
    """Appends an alert when two holders reverse a trade of the same shares within `minutes`."""

    def __init__(self, ledger: Ledger, out_dir: str, minutes: int = 60):
        super().__init__(ledger, out_dir)
        self.minutes = minutes
        self.keep_to("round trip time", minutes=minutes)
        schema = (
            "trade_id bigint, stock_id bigint, transaction_time timestamp_ntz, "
            "shares decimal(18,4), buyer_id bigint, seller_id bigint"
        )
        partition_keys = [
            "stock_id",
            F.least("buyer_id", "seller_id"),
            F.greatest("buyer_id", "seller_id"),
        ]
        self.seen = PartitionedTable(
            self.store, "seen", schema, partition_keys, day_of("transaction_time")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return trades_between_distinct_holders(market_trades(stream_df)).drop(
            "stock_ex_id", "price_total"
        )

    def commit(self, batch_df: DataFrame, name: str) -> None:
        batch_df = materialize(batch_df, self.spark)
        max_gap = timedelta(minutes=self.minutes)
        time = F.col("transaction_time")
        days = F.sequence(
            F.unix_date(day_of(time - max_gap)), F.unix_date(day_of(time + max_gap))
        )
        lookup_df = batch_df.withColumn("day", F.explode(days)).withColumn(
            "transaction_time", F.date_from_unix_date("day")
        )
        alerts_df = self._new_pairs(
            batch_df, self.seen.read(self.seen.touched_by(lookup_df))
        )
        self.store.commit(
            name,
            append={"alerts": alerts_df},
            partitions=self.seen.as_partitions(batch_df),
        )

    def _new_pairs(self, batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Find round trips with a trade in `batch_df`, using a time-bucketed range join."""
        max_gap = timedelta(minutes=self.minutes)
        time = F.col("transaction_time")
        trade = F.struct("transaction_time", "trade_id")

        def to_slot(timestamp: Column) -> Column:
            return time_bucket(timestamp, 2 * self.minutes)

        new_df = batch_df.select(
            *_ROUND_TRIP_KEY,
            F.explode(F.array(to_slot(time - max_gap), to_slot(time + max_gap))).alias(
                "slot"
            ),
            trade.alias("new"),
        )
        reversed_df = union_all(
            [batch_df, history_df.withColumn("seen_before", F.lit(True))]
        ).select(
            "stock_id",
            "shares",
            F.col("buyer_id").alias("seller_id"),
            F.col("seller_id").alias("buyer_id"),
            to_slot(time).alias("slot"),
            trade.alias("other"),
            "seen_before",
        )
        # Two trades in the same batch match twice, so keep only the chronologically ordered pair.
        new_is_first = F.col("new.transaction_time") < F.col("other.transaction_time")
        first_leg = F.least("new", "other")
        second_leg = F.greatest("new", "other")
        first_time = first_leg["transaction_time"]
        second_time = second_leg["transaction_time"]
        seller = F.col("seller_id")
        buyer = F.col("buyer_id")
        return (
            new_df.join(reversed_df, [*_ROUND_TRIP_KEY, "slot"])
            .filter(new_is_first | F.col("seen_before"))
            .filter((first_time < second_time) & (second_time <= first_time + max_gap))
            .select(
                first_leg["trade_id"].alias("first_trade_id"),
                second_leg["trade_id"].alias("second_trade_id"),
                "stock_id",
                "shares",
                F.when(new_is_first, seller).otherwise(buyer).alias("seller_id"),
                F.when(new_is_first, buyer).otherwise(seller).alias("buyer_id"),
            )
        )

    def result(self) -> DataFrame:
        schema = (
            "first_trade_id bigint, second_trade_id bigint, stock_id bigint, "
            "shares decimal(18,4), seller_id bigint, buyer_id bigint"
        )
        return self.store.read("alerts", StructType.fromDDL(schema))
