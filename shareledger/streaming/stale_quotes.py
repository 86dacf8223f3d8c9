"""Alerts for listings that stop receiving prices, raised by event-time timeouts rather than rows.

An interval is a run of postings that each follow the previous one within the allowed gap. Spark's
state holds each listing's intervals. They are more than the allowed gap apart, so their number is
bounded by elapsed time regardless of posting volume. A late posting adds, extends or merges
intervals, which updates the adjacent alerts without reading any history.

Postings are reduced to intervals before the shuffle, so busy listings do not become hot keys. State
and timeouts are shared per hash bucket, since a Python call costs far more than processing one
listing.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shareledger.functions.times import from_micros, timestamp_ntz_literal, to_micros
from shareledger.plans.selections import LISTING_KEY
from shareledger.session import set_worker_pythonpath
from shareledger.sources.folded import UpsertTable
from shareledger.sources.ledger import Ledger
from shareledger.streaming.base import StoreJob

ALLOWED_DAYS = 7

# Times are in microseconds, except for Spark's timeouts and watermark, which are in milliseconds.
_LISTING_SCHEMA = "stock_id bigint, stock_ex_id bigint"
_GAP_SCHEMA = f"{_LISTING_SCHEMA}, last_posted bigint, resumed bigint"
# Per-bucket state: intervals as (stock, exchange, start, end) and the watermark at the last update.
_STATE_SCHEMA = "stretches binary, clock bigint"
_STATE_DTYPE = np.dtype("<i8")
_BUCKETS = 1024
# Upper bound for the watermark, shortly before the maximum pandas timestamp.
_MAX_EVENT_DATE = date(2262, 1, 1)


class StaleQuotes(StoreJob):
    """Maintains the gaps in which a listing went longer than `allowed` without a positive price.

    The watermark is the latest posting time across all listings, to the millisecond, so replaying a
    feed gives the same alerts as processing it live. As a result, one posting dated far in the
    future makes all other listings stale. Each listing is monitored from its first posting onward.
    """

    source_tables = ("stock_price",)
    stateful = True

    def __init__(
        self,
        ledger: Ledger,
        out_dir: str,
        allowed: timedelta = timedelta(days=ALLOWED_DAYS),
    ):
        if allowed <= timedelta(0):
            raise ValueError("the allowed silence must be positive")
        super().__init__(ledger, out_dir)
        set_worker_pythonpath(self.spark)
        self.allowed = allowed // timedelta(microseconds=1)
        self.keep_to("allowed silence", allowed=allowed)
        self.alerts = UpsertTable(
            self.store, "stale_quotes", _GAP_SCHEMA, [*LISTING_KEY, "last_posted"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the gaps that are new, updated or `withdrawn`."""
        intervals = (
            stream_df.filter(F.col("price") > 0)
            .select(*LISTING_KEY, to_micros("time_start").alias("time"))
            .dropna()
            .mapInPandas(
                partial(_to_intervals, self.allowed),
                f"{_LISTING_SCHEMA}, since bigint, until bigint",
            )
        )
        return (
            _with_timer_watermark(intervals, F.col("until"))
            .withColumn("bucket", F.pmod(F.xxhash64(*LISTING_KEY), F.lit(_BUCKETS)))
            .groupBy("bucket")
            .applyInPandasWithState(
                partial(_update_gap_state, self.allowed),
                f"{_GAP_SCHEMA}, withdrawn boolean",
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )

    def commit(self, batch_df: DataFrame, commit_name: str) -> None:
        self.store.commit(
            commit_name,
            partitions=self.alerts.upsert(batch_df, delete=F.col("withdrawn")),
        )

    def result(self) -> DataFrame:
        """Return one row per gap. `resumed_at` is null while the gap is ongoing."""
        return self.alerts.read().select(
            *LISTING_KEY,
            from_micros("last_posted").alias("last_posted_at"),
            from_micros(F.col("last_posted") + self.allowed).alias("stale_after"),
            from_micros("resumed").alias("resumed_at"),
        )


def _with_timer_watermark(df: DataFrame, event_time: Column) -> DataFrame:
    """Add a watermark on `event_time` that drives timeouts without dropping late rows.

    Spark drops rows whose event-time column is behind the watermark. After the watermark has been
    derived from that column, it is therefore overwritten with a time the watermark never reaches.
    """
    capped_time = F.timestamp_micros(
        F.least(event_time, to_micros(timestamp_ntz_literal(_MAX_EVENT_DATE)))
    )
    watermarked = df.withColumn("clock", capped_time).withWatermark(
        "clock", "0 seconds"
    )
    sentinel_time = F.timestamp_micros(
        to_micros(timestamp_ntz_literal(_MAX_EVENT_DATE + timedelta(days=1)))
    )
    watermark_metadata = watermarked.schema["clock"].metadata
    return watermarked.select(
        *df.columns, sentinel_time.alias("clock", metadata=watermark_metadata)
    )


def _to_intervals(
    allowed: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sorted_pdf = batch.sort_values([*LISTING_KEY, "time"])
        gap = sorted_pdf.time - sorted_pdf.time.shift(fill_value=0)
        is_start = ~sorted_pdf.duplicated(LISTING_KEY) | (gap > allowed)
        end_times = sorted_pdf.time[is_start.shift(-1, fill_value=True)].to_numpy()
        yield sorted_pdf[is_start].rename(columns={"time": "since"}).assign(
            until=end_times
        )


def _update_gap_state(
    allowed: int, bucket: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a bucket's state on new intervals or a timeout, and emit the gaps that changed."""
    serialized, last_watermark = state.get if state.exists else (b"", 0)
    stored = _group_intervals_by_listing(
        [np.frombuffer(serialized, _STATE_DTYPE).reshape(-1, 4)]
    )
    incoming = _group_intervals_by_listing(
        batch[[*LISTING_KEY, "since", "until"]].to_numpy(_STATE_DTYPE)
        for batch in ([] if state.hasTimedOut else batches)
    )

    def get_deadline(intervals: list[list[int]]) -> int:
        # Spark does not support timeout timestamps before 1970.
        return max((intervals[-1][1] + allowed) // 1000, 1)

    watermark = state.getCurrentWatermarkMs()
    changes = []
    for listing in stored.keys() | incoming.keys():
        intervals = stored[listing]
        if (
            listing not in incoming
            and not last_watermark <= get_deadline(intervals) < watermark
        ):
            continue
        old_gaps = (
            _find_gaps(intervals, get_deadline(intervals) < last_watermark)
            if intervals
            else {}
        )
        stored[listing] = intervals = _merge_intervals(
            intervals + incoming.get(listing, []), allowed
        )
        new_gaps = _find_gaps(intervals, get_deadline(intervals) < watermark)
        changes += [
            (*listing, *gap, False) for gap in new_gaps.items() - old_gaps.items()
        ]
        changes += [
            (*listing, start, None, True) for start in old_gaps.keys() - new_gaps.keys()
        ]

    rows = [
        (*listing, *interval)
        for listing, intervals in stored.items()
        for interval in intervals
    ]
    state.update((np.array(rows, _STATE_DTYPE).tobytes(), watermark))
    if pending := [
        deadline
        for deadline in map(get_deadline, stored.values())
        if deadline >= watermark
    ]:
        state.setTimeoutTimestamp(min(pending))
    if changes:
        columns = [*LISTING_KEY, "last_posted", "resumed", "withdrawn"]
        yield pd.DataFrame(changes, columns=columns, dtype=object)


def _group_intervals_by_listing(
    arrays: Iterable[np.ndarray],
) -> dict[tuple[int, int], list[list[int]]]:
    intervals = defaultdict(list)
    for array in arrays:
        for stock, exchange, start, end in array.tolist():
            intervals[stock, exchange].append([start, end])
    return intervals


def _merge_intervals(intervals: list[list[int]], allowed: int) -> list[list[int]]:
    """Sort the intervals and merge those that are at most `allowed` apart."""
    merged = []
    for start, end in sorted(intervals):
        if merged and start - merged[-1][1] <= allowed:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _find_gaps(intervals: list[list[int]], is_stale: bool) -> dict[int, int | None]:
    """Map the last posting time before each gap to the first one after it, or None if ongoing."""
    resume_times = [start for start, _ in intervals[1:]] + ([None] if is_stale else [])
    return dict(zip((end for _, end in intervals), resume_times))
