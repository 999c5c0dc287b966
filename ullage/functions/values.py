"""Parsing and validation of sensor values: numeric, missing or unparseable."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    lower,
    pmod,
    trim,
    try_divide,
    when,
)

from ullage.signals import EMPTY_LEVEL, FULL_LEVEL

# A plain cast would also accept "1d", "0x1p3" and "Infinity".
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter using it."""
    return explode(array(expr))


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    number = as_column(number)
    return when(F.abs(number) < math.inf, number)


def to_number(text: Column | str) -> Column:
    """Parse a decimal string, allowing surrounding spaces; null if invalid or non-finite."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def is_missing(text: Column | str) -> Column:
    """Check whether a raw value is null, blank or "NaN" (case-insensitive)."""
    return coalesce(lower(trim(text)).isin("", "nan"), lit(True))


def is_bad_text(text: Column | str, number: Column | None = None) -> Column:
    """Check whether a raw value is neither numeric nor missing. Pass `number` if already parsed."""
    number = to_number(text) if number is None else number
    return number.isNull() & ~is_missing(text)


def is_valid_level(level: Column | str) -> Column:
    """Check whether a level is within the valid gauge range; null if the level is null."""
    return as_column(level).between(EMPTY_LEVEL, FULL_LEVEL)


def exceeds(value: Column | str, threshold: float) -> Column:
    """Check whether a value exceeds a threshold, ignoring float noise beyond six decimals."""
    value = as_column(value)
    # Rounding converts via a decimal string, so short-circuit on the cheap comparison first.
    return (value > threshold) & (F.round(value, 6) > threshold)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide integers without the precision loss of `/` on large values."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def on_line(x: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Linearly interpolate at `x` from (x0, y0) to (x1, y1); return `y0` without a second point."""
    return coalesce(y0 + try_divide((y1 - y0) * (x - x0), x1 - x0), y0)
