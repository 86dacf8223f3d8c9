"""Daily sketches of active traders, updated incrementally from incoming trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.plans.sketches import approx_active_traders, daily_trader_sketches
from shareledger.sources.ledger import Ledger
from shareledger.sources.partitioned import PartitionedTable
from shareledger.sources.scratch import materialize
from shareledger.streaming.base import StoreJob


class ActiveTraders(StoreJob):
    """Maintains one HLL sketch per exchange and day, and estimates distinct traders from them."""

    def __init__(self, ledger: Ledger, out_dir: str):
        super().__init__(ledger, out_dir)
        columns = "stock_ex_id bigint, trade_date date, sketch binary"
        self.sketches = PartitionedTable(
            self.store, "daily_traders", columns, ["stock_ex_id"], F.col("trade_date")
        )

    def commit(self, batch: DataFrame, name: str) -> None:
        batch_sketches = materialize(
            daily_trader_sketches(self.ledger.with_tables(trade=batch)), self.spark
        )
        affected_partitions = self.sketches.touched_by(batch_sketches)
        merged_sketches = (
            batch_sketches.unionByName(self.sketches.read(affected_partitions))
            .groupBy("stock_ex_id", "trade_date")
            .agg(F.hll_union_agg("sketch").alias("sketch"))
        )
        self.store.commit(
            name,
            partitions=self.sketches.as_partitions(
                merged_sketches, affected_partitions
            ),
        )

    def result(self) -> DataFrame:
        return approx_active_traders(self.sketches.read())
