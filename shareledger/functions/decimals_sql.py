"""Exact arithmetic for the DuckDB reference queries used to verify job output in tests.

DuckDB uses floating-point division for decimals, so these helpers use integer arithmetic.
"""


def to_units_sql(value: str, scale: int) -> str:
    """Build SQL that converts a decimal of the given scale to its unscaled integer."""
    return f"(({value})::DECIMAL(38,{scale}) * {10**scale})::HUGEINT"


def divide_rounded_sql(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL that divides two integers, rounds to an integer and multiplies by `10**-scale`."""
    magnitude = (
        f"(2 * abs({dividend}) + abs({divisor})) // (2 * nullif(abs({divisor}), 0))"
    )
    quotient = f"sign({dividend}) * sign({divisor}) * ({magnitude})"
    return f"(({quotient})::DECIMAL(30,0) * 0.{'1':0>{scale}})::DECIMAL(28,{scale})"


def percent(shares: str, total: str) -> str:
    """Build SQL for `shares` as a percentage of `total`, rounded to two decimal places."""
    return divide_rounded_sql(
        f"10000 * {to_units_sql(shares, 4)}", to_units_sql(total, 4), 2
    )
