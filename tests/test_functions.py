"""Check that decimal arithmetic rounds only once and time functions ignore the session time zone."""

import random
from decimal import Decimal as D
from fractions import Fraction

from pyspark.sql import functions as F

from shareledger.functions.decimals import percent, scale_shares
from shareledger.functions.times import time_bucket, to_second_text
from tests.support import make_df, collect_rows


def round_exact(value: Fraction, scale: int) -> D:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return D(f"{'-' if value < 0 else ''}{unscaled}e-{scale}")


def test_percent_at_and_near_rounding_midpoints(spark):
    rng = random.Random(1)
    denominators = [D(2 * 10 ** rng.randrange(14)) for _ in range(300)]
    offsets = [D("-0.0001"), D(0), D("0.0001")]
    pairs = [
        (d * (2 * rng.randrange(-9999, 9999) + 1) / 20_000 + offset, d)
        for d in denominators
        for offset in offsets
    ]
    pairs += [
        (
            D(rng.randrange(-(10**18), 10**18)) / 10**4,
            D(3 ** rng.randrange(35)) / -(10**4),
        )
        for _ in range(300)
    ]
    df = make_df(
        spark, "part decimal(28,4), whole decimal(28,4)", [*pairs, (1, 0), (1, None)]
    )
    expected = [(round_exact(100 * Fraction(a) / Fraction(b), 2),) for a, b in pairs]
    assert collect_rows(df.select(percent(df.part, df.whole))) == [
        *expected,
        (None,),
        (None,),
    ]


def test_scaled_shares_are_not_rounded_twice(spark):
    cases = [
        ("0.0001", "0.499999"),
        ("-0.0001", "0.5"),
        (10**20, "0.000001"),
        (10**19, "0.000001"),
    ]
    df = make_df(spark, "shares decimal(28,4), factor decimal(18,6)", cases)
    scaled = collect_rows(df.select(scale_shares(df.shares, df.factor)))
    assert scaled == [(0,), (D("-0.0001"),), (None,), (10**13,)]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    times = ["2024-03-10 01:59:59.999999", "2024-03-10 02:00:00", "2024-03-10 03:00:00"]
    df = make_df(spark, "time timestamp_ntz", [(time,) for time in times])
    formatted, buckets = zip(
        *collect_rows(df.select(to_second_text(F.col("time")), time_bucket("time", 30)))
    )
    assert list(formatted) == [time[:19] for time in times]
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 3]
