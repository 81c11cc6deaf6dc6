"""Arithmetic that behaves the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, pmod, try_divide, when

from linepulse.functions.columns import as_column

_DECIMAL_TEXT = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; return null for null input.

    Uses a range comparison to allow predicate pushdown.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double; return null for words and Java literals like ``7f``."""
    return when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full range of a long."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
