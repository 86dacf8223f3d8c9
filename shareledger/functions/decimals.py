"""Exact decimal arithmetic.

When a product or quotient exceeds precision 38, Spark rounds it to scale 6. Rounding again to
scale 2 or 4 can leave the last digit off by one. These helpers avoid double rounding by rounding
exactly once, using HALF_UP (ties away from zero).
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SHARES = DecimalType(18, 4)
SHARE_TOTAL = DecimalType(28, 4)
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(18, 6)
CONVERTED = DecimalType(38, 8)


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with zero."""
    return F.coalesce(value, F.lit(0))


def to_units(value: Column, scale: int) -> Column:
    """Convert a decimal of the given scale to its unscaled integer for lossless multiplication."""
    return (value * 10**scale).cast(DecimalType(38, 0))


def from_units(units: Column, scale: int, target_scale: int) -> Column:
    """Convert an unscaled integer with implied `scale` to a decimal rounded to `target_scale`."""
    return F.round(units, target_scale - scale) * F.lit(Decimal(1).scaleb(-scale))


def divide_rounded(dividend: Column, divisor: Column) -> Column:
    """Divide and round to two decimal places, returning null if the divisor is null or zero."""
    # Subtracting the remainder makes the quotient exact at scale 3, so Spark does not round it.
    remainder = F.try_mod(dividend, divisor * F.lit(Decimal("0.001")))
    return F.round(F.try_divide(dividend - remainder, divisor), 2).cast(MONEY_TOTAL)


def percent(shares: Column, total: Column) -> Column:
    """Return `shares` as a percentage of `total` at scale 2, or null if `total` is zero."""
    return divide_rounded(shares.cast(SHARE_TOTAL) * 100, total.cast(SHARE_TOTAL))


def scale_shares(shares: Column, multiplier: Column) -> Column:
    """Multiply shares by a scale-6 multiplier and round to `SHARES`, returning null on overflow."""
    product = F.try_multiply(
        to_units(shares, SHARES.scale), to_units(multiplier, RATE.scale)
    )
    return from_units(product, SHARES.scale + RATE.scale, SHARES.scale).try_cast(SHARES)
