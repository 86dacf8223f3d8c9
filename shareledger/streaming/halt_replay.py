"""Replay price postings to find the ones that trigger a halt and the state before each posting.

The rule is sequential: a halt suppresses later postings that might otherwise have triggered one.
Most listings are therefore scanned in order. A skewed listing that is too large for one task uses
graph traversal instead. For each posting, as-of lookups find where the next halt would start if
that posting triggered one, and the actual halts are the path along those edges. A path has at most
one halt per duration, so traversing it takes about ten passes for a year of daily halts.

Times are in microseconds and prices in cents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.operators.graphs import traverse_paths
from shareledger.operators.joins import union_all
from shareledger.operators.ordered import (
    Segments,
    latest,
    previous_non_null,
    running,
    store_and_run,
)
from shareledger.plans.selections import LISTING_KEY
from shareledger.session import set_worker_pythonpath
from shareledger.sources.scratch import materialize_with_count

# Per-listing state: the reference price for the next posting and the start of the latest halt.
STATE_COLUMNS = ["reference", "last_halt"]
# Sort order of a listing's rows in a replay: initial state, postings, final state.
OPENING, POSTED, CLOSING = range(3)

_COLUMNS = [*LISTING_KEY, "time", "cents", *STATE_COLUMNS, "step"]
_SORT_COLUMNS = ["step", "time"]
_MIN_TIME = -(2**62)
# Splitting a listing costs several shuffles, so by default listings with up to a million postings
# are scanned sequentially.
_COST_PENALTY = 20


@dataclass(frozen=True)
class HaltRule:
    """A move of at least `percent` of the reference price triggers a halt lasting `duration`."""

    percent: int
    duration: int

    def replay(self, initial_state: DataFrame, postings: DataFrame) -> DataFrame:
        """Return each posting with its prior `STATE_COLUMNS` and the start of its `halt`, if any.

        `postings` must have a listing key, a `time` that is unique per listing, and positive
        `cents`. `initial_state` covers the listings that have had earlier postings. Postings are
        returned with `step` `POSTED`, and each listing's final state with `step` `CLOSING`.
        """
        set_worker_pythonpath(postings.sparkSession)
        listings = postings.select(*LISTING_KEY).distinct()
        dfs_by_step = {OPENING: initial_state, POSTED: postings, CLOSING: listings}
        tagged = union_all(
            df.withColumn("step", F.lit(step)) for step, df in dfs_by_step.items()
        )
        steps, row_count = materialize_with_count(
            tagged.select(*[F.col(column).cast("long") for column in _COLUMNS])
        )
        segments = Segments(steps, LISTING_KEY, _SORT_COLUMNS, row_count, _COST_PENALTY)
        if segments.any_cut:
            regular_df, skewed_df = segments.whole_and_cut(steps)
            replayed = union_all([self._walked(regular_df), self._jumped(skewed_df)])
        else:
            replayed = self._walked(steps)
        return replayed.filter(F.col("step") != OPENING)

    def _walked(self, steps: DataFrame) -> DataFrame:
        schema = ", ".join(f"{column} bigint" for column in [*_COLUMNS, "halt"])
        sorted_df = steps.repartition(*LISTING_KEY).sortWithinPartitions(
            *LISTING_KEY, *_SORT_COLUMNS
        )
        return sorted_df.mapInArrow(self._walk, schema)

    def _walk(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan the sorted rows sequentially, holding one listing's state at a time."""
        listing = None
        for batch in batches:
            output_rows = []
            for stock, exchange, time, cents, *row_state, step in zip(
                *batch.to_pydict().values()
            ):
                if (stock, exchange) != listing:
                    listing, (reference, last_halt) = (stock, exchange), row_state
                prior_state, halt = (reference, last_halt), None
                if (
                    step == POSTED
                    and last_halt is not None
                    and time < last_halt + self.duration
                ):
                    halt = last_halt
                elif step == POSTED:
                    if (
                        reference
                        and 100 * abs(cents - reference) >= self.percent * reference
                    ):
                        halt = last_halt = time
                    reference = cents
                output_rows.append(
                    (stock, exchange, time, cents, *prior_state, step, halt)
                )
            columns = [pa.array(column, pa.int64()) for column in zip(*output_rows)]
            yield pa.record_batch(columns, [*batch.schema.names, "halt"])

    def _jumped(self, steps: DataFrame) -> DataFrame:
        """Compute the same result as `_walked` without shuffling a whole listing to one task."""
        time = F.col("time")
        last_halt = F.col("last_halt")
        halt = F.col("halt")
        starts = (
            traverse_paths(self._next_halts(steps))
            .select("node.*")
            .withColumn("halt", time)
        )
        with_last_halt = store_and_run(
            steps.join(starts, [*LISTING_KEY, "time"], "left"),
            LISTING_KEY,
            _SORT_COLUMNS,
            last_halt=previous_non_null(F.coalesce(halt, last_halt)),
        )
        active_halt = F.when(time < last_halt + self.duration, last_halt)
        accepted_price = F.when(halt.isNull() | (halt == time), F.col("cents"))
        return store_and_run(
            with_last_halt.withColumn("halt", F.coalesce(halt, active_halt)),
            LISTING_KEY,
            _SORT_COLUMNS,
            reference=previous_non_null(F.coalesce(accepted_price, "reference")),
        )

    def _next_halts(self, steps: DataFrame) -> DataFrame:
        """Build edges for `traverse_paths`, from a candidate halt at each posting to the next halt.

        The next halt starts at the first posting at or after the halt's end if its move from the
        halt price reaches the threshold. Otherwise it starts at the first later posting whose move
        from the previous posting does. Each path starts at the listing's initial state, which is
        treated as a halt at its reference price.
        """
        time = F.col("time")
        cents = F.col("cents")
        is_posting = F.col("step") == POSTED
        posting = F.struct(time, cents)
        following = F.col("following")
        resumed = F.col("resumed")
        postings = steps.filter(is_posting).select(
            *LISTING_KEY, time, cents, (-time).alias("back")
        )
        moves = running(
            postings, LISTING_KEY, ["back"], following=previous_non_null(posting)
        ).select(
            *LISTING_KEY,
            "back",
            posting.alias("resumed"),
            F.when(self._is_sharp(following.cents, cents), following.time).alias(
                "sharp_at"
            ),
        )
        start_nodes = (
            steps.filter(~is_posting)
            .groupBy(*LISTING_KEY, F.lit(True).alias("start"))
            .agg(
                F.coalesce(F.max("last_halt"), F.lit(_MIN_TIME)).alias("time"),
                F.max("reference").alias("cents"),
            )
        )
        candidates = union_all(
            [start_nodes, postings.withColumn("start", F.lit(False))]
        )
        timeline = union_all(
            [moves, candidates.withColumn("back", -(time + self.duration))]
        )
        halt_ends = store_and_run(
            timeline.withColumn("is_end", time.isNotNull()),
            LISTING_KEY,
            ["back", "is_end"],
            resumed=latest(resumed),
            sharp_at=latest(F.col("sharp_at")),
        ).filter("is_end")
        halt_on_resume = F.when(self._is_sharp(resumed.cents, cents), resumed.time)
        next_halt = F.coalesce(halt_on_resume, "sharp_at")
        return halt_ends.select(
            F.struct(*LISTING_KEY, time).alias("node"),
            F.when(
                next_halt.isNotNull(), F.struct(*LISTING_KEY, next_halt.alias("time"))
            ).alias("next"),
            "start",
        )

    def _is_sharp(self, cents: Column, reference: Column) -> Column:
        decimal_reference = reference.cast("decimal(20,0)")
        return (
            100 * F.abs(cents - decimal_reference) >= self.percent * decimal_reference
        )
