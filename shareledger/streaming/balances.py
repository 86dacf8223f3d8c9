"""Streaming running totals over all trades: positions and each issuer's authorized share headroom.

There is no watermark, because a trade must be counted no matter how late it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.plans.positions import (
    POSITION_KEY,
    issue_totals,
    issuer_trades,
    label_positions,
    movements,
)
from shareledger.sources.folded import UpsertTable
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize
from shareledger.streaming.base import StoreJob


class Positions(StoreJob):
    """Maintains a table equal to `current_positions` over all trades processed so far."""

    stateful = True

    def __init__(self, ledger: Ledger, out_dir: str):
        super().__init__(ledger, out_dir)
        columns = (
            "shareholder_id bigint, type string, stock_id bigint, shares decimal(28,4)"
        )
        self.positions = UpsertTable(self.store, "positions", columns, POSITION_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            movements(stream_df)
            .groupBy(*POSITION_KEY)
            .agg(F.sum("share_change").alias("shares"))
        )

    def commit(self, batch: DataFrame, name: str) -> None:
        updates = label_positions(
            self.ledger, batch.withColumn("closed", F.col("shares") == 0)
        )
        self.store.commit(
            name, partitions=self.positions.upsert(updates, delete=F.col("closed"))
        )

    def result(self) -> DataFrame:
        return self.positions.read()


class AuthorizedHeadroom(StoreJob):
    """Tracks how many more shares of each stock can be issued under its latest open authorization.

    The output table holds the running totals, so no separate streaming state is needed. This lets
    Spark split a skewed stock key in the issuer join, which it does not do in a stateful query.
    """

    def __init__(self, ledger: Ledger, out_dir: str):
        super().__init__(ledger, out_dir)
        columns = (
            "stock_id bigint, issued decimal(28,4), bought_back decimal(28,4), "
            "authorized decimal(18,4), headroom decimal(28,4)"
        )
        self.headroom = UpsertTable(self.store, "headroom", columns, ["stock_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return issuer_trades(self.ledger.with_tables(trade=stream_df)).select(
            "stock_id", "issuer_id", "buyer_id", "seller_id", "shares"
        )

    def commit(self, batch: DataFrame, name: str) -> None:
        batch_totals = materialize(batch.groupBy("stock_id").agg(*issue_totals()))
        previous_totals = (
            self.headroom.read()
            .join(batch_totals, "stock_id", "left_semi")
            .select(*batch_totals.columns)
        )
        authorizations = (
            self.ledger.shares_authorized.filter(F.col("time_end").isNull())
            .groupBy("stock_id")
            .agg(F.max_by("authorized", "time_start").alias("authorized"))
        )
        updates = (
            previous_totals.unionByName(batch_totals)
            .groupBy("stock_id")
            .agg(
                F.sum("issued").alias("issued"),
                F.sum("bought_back").alias("bought_back"),
            )
            .join(authorizations, "stock_id", "left")
            .withColumn(
                "headroom", F.col("authorized") + F.col("bought_back") - F.col("issued")
            )
        )
        self.store.commit(name, partitions=self.headroom.upsert(updates))

    def result(self) -> DataFrame:
        return self.headroom.read()
