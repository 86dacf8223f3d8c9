"""Sliding-window alerts on high trading volume per stock, corrected for late trades.

Spark aggregates open windows in its state store, which a watermark limits to about a day. A
watermark alone would drop trades that arrive after their window has closed, so each batch also
appends partial aggregates per slot (the window's slide interval). Windows affected by a late trade
are recomputed from these. History is read only in that case, and only for the affected days.

A backfill batch can span months, and its windows would enter the state store only to be evicted.
Windows that the backlog itself closes are therefore also computed from the slots, batch by batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.functions.times import day_of, from_micros, time_bucket, to_micros
from shareledger.operators.joins import union_all
from shareledger.operators.spread import repartition_by_row_count
from shareledger.plans.selections import BLOCK_TRADE_SHARES, market_trades
from shareledger.sources.feeds import BATCH_BYTES
from shareledger.sources.folded import AggregateTable
from shareledger.sources.ledger import Ledger
from shareledger.sources.partitioned import PartitionedTable
from shareledger.sources.schemas import SCHEMAS
from shareledger.sources.scratch import materialize_with_metrics
from shareledger.streaming.base import StoreJob

_TOTALS_SCHEMA = "shares decimal(28,4), trades bigint, largest_trade decimal(18,4)"
_MICROS_PER_MINUTE = 60_000_000
# Chunk size in window lengths. Chunks whose total volume does not exceed the threshold are pruned.
_WINDOWS_PER_CHUNK = 12


class VolumeAlerts(StoreJob):
    """Tracks the windows in which more than `above` shares of a stock were traded on exchanges.

    A window spans `slots` slots of `slot_minutes` each and slides by one slot. It closes once a
    previous batch has contained a trade more than `grace_minutes` after the window's end.
    """

    stateful = True

    def __init__(
        self,
        ledger: Ledger,
        out_dir: str,
        above: int = BLOCK_TRADE_SHARES,
        slots: int = 4,
        slot_minutes: int = 15,
        grace_minutes: int = 24 * 60,
    ):
        super().__init__(ledger, out_dir)
        self.above, self.slots = above, slots
        self.slot_minutes = slot_minutes
        self.grace_minutes = grace_minutes
        self.keep_to(
            "alert rule",
            above=above,
            slots=slots,
            slot=slot_minutes,
            grace=grace_minutes,
        )
        self.history = PartitionedTable(
            self.store,
            "slot_volumes",
            f"stock_id bigint, slot bigint, {_TOTALS_SCHEMA}",
            ["stock_id"],
            day_of(self._start_of(F.col("slot"))),
        )
        # A window's totals never decrease, so merging with max yields the up-to-date values.
        self.alerts = AggregateTable(
            self.store,
            "volume_alerts",
            f"stock_id bigint, slot bigint, {_TOTALS_SCHEMA}",
            ["stock_id", "slot"],
            **{
                column: F.max(column)
                for column in ("shares", "trades", "largest_trade")
            },
        )

    def backfill(self, ledger_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        trades_df = market_trades(Ledger.load(self.spark, ledger_dir).trade)
        (latest_micros,) = trades_df.agg(to_micros(F.max("transaction_time"))).first()
        if (
            slot := self._first_open_at(latest_micros or 0)
        ) > self._first_slot_in_state():
            self.store.commit(
                f"{self.name}/state from {slot}", notes={"first_slot_in_state": slot}
            )
        return super().backfill(ledger_dir, batch_bytes)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Union open windows above the threshold, keyed by first `slot`, with `trade` structs."""
        trades_df = market_trades(stream_df)
        in_state = (
            time_bucket("transaction_time", self.slot_minutes)
            >= self._first_slot_in_state()
        )
        # Watermarks require zone-aware timestamps. Interpret times as UTC to avoid DST shifts.
        event_time = F.timestamp_micros(to_micros("transaction_time"))
        events_df = trades_df.filter(in_state).withColumn("event_time", event_time)
        window_duration, slide_duration = (
            f"{n * self.slot_minutes} minutes" for n in (self.slots, 1)
        )
        first_slot = F.unix_micros("window.start") / (
            self.slot_minutes * _MICROS_PER_MINUTE
        )
        alerts_df = (
            events_df.withWatermark("event_time", f"{self.grace_minutes + 1} minutes")
            .groupBy(
                "stock_id", F.window("event_time", window_duration, slide_duration)
            )
            .agg(*_trade_totals())
            .filter(F.col("shares") > self.above)
            .withColumn("slot", F.round(first_slot).cast("long"))
        )
        return union_all(
            [alerts_df.drop("window"), trades_df.select(F.struct("*").alias("trade"))]
        )

    def commit(self, batch_df: DataFrame, name: str) -> None:
        trades_df = batch_df.filter(F.col("trade").isNotNull()).select("trade.*")
        slot = time_bucket("transaction_time", self.slot_minutes)
        first_open = self._first_open_slot()
        # The earliest window containing a slot starts this many slots before it.
        lookback = self.slots - 1
        cutoff_slot = max(first_open, self._first_slot_in_state()) + lookback
        slotted_df = repartition_by_row_count(
            trades_df.withColumn("slot", slot), batch_df.count(), "stock_id", "slot"
        )
        volumes_df, metrics = materialize_with_metrics(
            slotted_df.groupBy("stock_id", "slot").agg(
                *_trade_totals(), F.max(to_micros("transaction_time")).alias("latest")
            ),
            latest=F.max("latest"),
            any_late=F.bool_or(F.col("slot") - lookback < first_open),
            any_to_sum=F.bool_or(F.col("slot") < cutoff_slot),
        )
        alerts_df = batch_df.filter(F.col("trade").isNull()).drop("trade")
        appends = {}
        if metrics["any_late"]:
            appends["late_trade"] = trades_df.filter(slot - lookback < first_open)
        if metrics["any_to_sum"]:
            alerts_df = alerts_df.unionByName(
                self._corrections(volumes_df, cutoff_slot)
            )
        self.store.commit(
            name,
            append=appends,
            partitions=self.alerts.add(alerts_df)
            | self.history.as_partitions(volumes_df),
            notes={"latest_trade": max(metrics["latest"] or 0, self._latest_trade())},
        )

    def result(self) -> DataFrame:
        """Return all alerts, including those for windows that are still open."""
        return self._described(self.alerts.read())

    def closed_alerts(self) -> DataFrame:
        """Return alerts for closed windows, which only a late trade can still update."""
        return self._described(
            self.alerts.read().filter(F.col("slot") < self._first_open_slot())
        )

    def late_trades(self) -> DataFrame:
        """Return the trades that arrived after one of their windows had closed."""
        return self.store.read("late_trade", SCHEMAS["trade"])

    def _corrections(self, volumes_df: DataFrame, cutoff_slot: int) -> DataFrame:
        """Recompute alerts around the batch's slots before `cutoff_slot` from all trades so far."""
        slot = F.col("slot")
        lookback = self.slots - 1
        needs_recompute = F.col("slot") < cutoff_slot
        lookup_df = volumes_df.filter(needs_recompute).select(
            "stock_id",
            F.explode(F.sequence(slot - lookback, slot + lookback)).alias("slot"),
        )
        history_df = self.history.read(self.history.touched_by(lookup_df))
        combined_df = union_all(
            [history_df, volumes_df.withColumn("due", needs_recompute)]
        )

        def to_chunk_id(first_slot: Column) -> Column:
            return F.floor(first_slot / (_WINDOWS_PER_CHUNK * self.slots))

        chunk_ids = F.array_distinct(
            F.array(to_chunk_id(slot - lookback), to_chunk_id(slot))
        )
        chunk_keys = ["stock_id", "stretch"]
        chunk_window = Window.partitionBy(*chunk_keys)
        may_alert = F.bool_or("due").over(chunk_window) & (
            F.sum("shares").over(chunk_window) > self.above
        )
        return (
            repartition_by_row_count(
                combined_df.withColumn("stretch", F.explode(chunk_ids)),
                combined_df.count(),
                *chunk_keys,
            )
            .withColumn("may_alert", may_alert)
            .filter("may_alert")
            .withColumn("slot", F.explode(F.sequence(slot - lookback, slot)))
            .filter(to_chunk_id(slot) == F.col("stretch"))
            .groupBy(*chunk_keys, "slot")
            .agg(
                F.sum("shares").alias("shares"),
                F.sum("trades").alias("trades"),
                F.max("largest_trade").alias("largest_trade"),
            )
            .filter(F.col("shares") > self.above)
            .drop("stretch")
        )

    def _latest_trade(self) -> int:
        # Spark's watermark starts at the Unix epoch, so earlier windows always count as closed.
        return self.store.latest_note(
            "latest_trade", (self.grace_minutes + 1) * _MICROS_PER_MINUTE
        )

    def _first_slot_in_state(self) -> int:
        return self.store.latest_note("first_slot_in_state", 0)

    def _first_open_slot(self) -> int:
        return self._first_open_at(self._latest_trade())

    def _first_open_at(self, latest_micros: int) -> int:
        earliest_end = latest_micros - self.grace_minutes * _MICROS_PER_MINUTE
        return -(-earliest_end // (self.slot_minutes * _MICROS_PER_MINUTE)) - self.slots

    def _start_of(self, slot: Column) -> Column:
        return from_micros(slot * (self.slot_minutes * _MICROS_PER_MINUTE))

    def _described(self, alerts_df: DataFrame) -> DataFrame:
        start = self._start_of(F.col("slot"))
        end = start + timedelta(minutes=self.slots * self.slot_minutes)
        bounds = [start.alias("window_start"), end.alias("window_end")]
        return alerts_df.select(
            "stock_id", *bounds, "shares", "trades", "largest_trade"
        )


def _trade_totals() -> list[Column]:
    return [
        F.sum("shares").alias("shares"),
        F.count("*").alias("trades"),
        F.max("shares").alias("largest_trade"),
    ]
