"""Trading halts triggered by large price moves and recomputed when a posting arrives late.

Whether a posting triggers a halt depends on all earlier postings, and a late one can change every
later halt. Spark's state store would therefore have to hold a listing's full history as one value.
Instead, each posting is stored with its prior state, and a batch replays each affected listing from
its earliest new posting. The replay covers the batch plus only the history after its late rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.functions.decimals import MONEY, from_units, to_units
from shareledger.functions.times import day_of, from_micros, to_micros
from shareledger.operators.joins import join_summary, union_all
from shareledger.plans.selections import LISTING_KEY
from shareledger.sources.folded import UpsertTable
from shareledger.sources.ledger import Ledger
from shareledger.sources.partitioned import PartitionedTable
from shareledger.sources.scratch import materialize
from shareledger.streaming.base import StoreJob
from shareledger.streaming.halt_replay import CLOSING, POSTED, STATE_COLUMNS, HaltRule

_LISTING_SCHEMA = "stock_id bigint, stock_ex_id bigint"


class TradingHalts(StoreJob):
    """Maintains the trading halts per stock and exchange, including ongoing ones.

    Postings are rows with a positive price, deduplicated to the highest price per listing and time.
    A move of at least `percent` of the reference price triggers a halt lasting `duration`, during
    which further postings are ignored. Every other posting, including one that triggers a halt,
    becomes the new reference price.
    """

    source_tables = ("stock_price",)

    def __init__(
        self,
        ledger: Ledger,
        out_dir: str,
        percent: int = 10,
        duration: timedelta = timedelta(hours=24),
    ):
        if percent <= 0 or duration <= timedelta(0):
            raise ValueError("a halt's percent and duration must be positive")
        super().__init__(ledger, out_dir)
        self.percent, self.duration = percent, duration
        self.keep_to("halt rule", percent=percent, duration=duration)
        day = day_of(from_micros("time"))
        state_schema = "reference bigint, last_halt bigint"
        posting_schema = f"{_LISTING_SCHEMA}, time bigint, cents bigint, {state_schema}"
        self.postings = PartitionedTable(
            self.store, "postings", posting_schema, LISTING_KEY, day
        )
        self.halted = PartitionedTable(
            self.store,
            "halted_postings",
            f"{posting_schema}, halt bigint",
            LISTING_KEY,
            day,
        )
        self.latest = UpsertTable(
            self.store,
            "listing_state",
            f"{_LISTING_SCHEMA}, {state_schema}",
            LISTING_KEY,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        cents = to_units(F.col("price"), MONEY.scale).cast("long")
        return stream_df.filter(F.col("price") > 0).select(
            *LISTING_KEY, to_micros("time_start").alias("time"), cents.alias("cents")
        )

    def commit(self, batch_df: DataFrame, commit_name: str) -> None:
        new_df = materialize(_deduplicate_postings(batch_df), self.spark)
        listings = new_df.groupBy(*LISTING_KEY).agg(F.min("time").alias("since"))
        partitions = self.postings.from_day_of(new_df)

        def split(table: PartitionedTable) -> tuple[DataFrame, DataFrame]:
            """Split the stored rows into those left unchanged and those to replay."""
            stored = join_summary(table.read(partitions), listings, LISTING_KEY, "left")
            needs_replay = F.coalesce(F.col("time") >= F.col("since"), F.lit(False))
            return stored.filter(~needs_replay), stored.filter(needs_replay)

        (unchanged, to_replay), (unchanged_halted, _) = split(self.postings), split(
            self.halted
        )
        replayed = materialize(
            self._replayed(new_df, to_replay, listings.drop("since"))
        )
        postings = replayed.filter(F.col("step") == POSTED)
        halted = union_all(
            [unchanged_halted, postings.filter(F.col("halt").isNotNull())]
        )
        self.store.commit(
            commit_name,
            partitions=self.postings.as_partitions(
                union_all([unchanged, postings]), partitions
            )
            | self.halted.as_partitions(halted, partitions)
            | self.latest.upsert(replayed.filter(F.col("step") == CLOSING)),
        )

    def result(self) -> DataFrame:
        is_trigger = F.col("time") == F.col("halt")
        start = from_micros("halt")
        reference_price, trigger_price = (
            from_units(
                F.max(F.when(is_trigger, F.col(column))), MONEY.scale, MONEY.scale
            ).cast(MONEY)
            for column in ("reference", "cents")
        )
        bounds = [start.alias("halt_start"), (start + self.duration).alias("halt_end")]
        return (
            self.halted.read()
            .groupBy(*LISTING_KEY, *bounds)
            .agg(
                reference_price.alias("reference_price"),
                trigger_price.alias("trigger_price"),
                F.count_if(~is_trigger).alias("ignored_postings"),
            )
        )

    def _replayed(
        self, new_df: DataFrame, to_replay: DataFrame, listings: DataFrame
    ) -> DataFrame:
        """Return the postings with their prior state and `halt`, and each listing's final state."""
        # Start from the prior state of the earliest stored posting to replay, or the latest state.
        states = union_all(
            [to_replay, self.latest.read().join(listings, LISTING_KEY, "left_semi")]
        )
        earliest = F.min_by(
            F.struct(*STATE_COLUMNS), F.struct(F.col("time").isNull(), "time")
        )
        initial_state = states.groupBy(*LISTING_KEY).agg(earliest.alias("state"))
        rule = HaltRule(self.percent, self.duration // timedelta(microseconds=1))
        postings = _deduplicate_postings(union_all([new_df, to_replay]))
        return rule.replay(initial_state.select(*LISTING_KEY, "state.*"), postings)


def _deduplicate_postings(df: DataFrame) -> DataFrame:
    return df.groupBy(*LISTING_KEY, "time").agg(F.max("cents").alias("cents"))
