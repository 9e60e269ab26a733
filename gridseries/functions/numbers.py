"""Numeric column expressions. Missing values are always null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept "35f", "12d", "0x1p3" and "NaN". Possessive quantifiers keep matching linear.
NUMBER_PATTERN = r"\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf(?:inity)?+))\s*+\z"


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number or infinity, ignoring surrounding ASCII whitespace."""
    return text.rlike(NUMBER_PATTERN)


def coerce_number(text: Column) -> Column:
    """Cast the text to double, or return null if it is not numeric."""
    return F.when(is_number(text), text.try_cast("double"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN or infinite values and true otherwise. Supports Parquet predicate pushdown."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Scale, round half to even and scale back, as NumPy does: 1.015 gives 1.01, whereas ``bround`` gives 1.02."""
    scale = 10.0**digits
    return F.rint(value * scale) / scale


def percent_change(value: Column, previous: Column) -> Column:
    """Return the change from ``previous`` as a percentage of its absolute value, or null if it is null or 0."""
    return F.try_divide(100 * (value - previous), F.abs(previous))


def exceeds_tolerance(total: Column, computed: Column, tolerance: float) -> Column:
    """Check whether a computed sum differs from the published total by more than the relative tolerance."""
    return F.abs(total - computed) > tolerance * F.abs(total)
