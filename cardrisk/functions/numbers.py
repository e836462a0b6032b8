"""Numeric helpers: missing values, safe division, seeded hashing and decimal string validation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrisk.functions.columns import ColumnOrName, as_column

# A decimal with optional sign, exponent and surrounding spaces. Spark's cast also accepts "1d", "0x1p3" and "NaN".
DECIMAL_PATTERN = (
    " *+[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
)


def is_missing(value: ColumnOrName) -> Column:
    """Return whether the value is null or NaN."""
    return F.isnull(value) | F.isnan(value)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite, or null if it is null."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def all_finite(values: Column) -> Column:
    """Return whether an array has no NaN or infinity. Nulls are ignored; an all-null array yields null."""
    return is_finite(F.array_min(values)) & is_finite(F.array_max(values))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return condition.eqNullSafe(True)


def is_decimal(text: Column) -> Column:
    """Return whether the entire string is a single decimal number."""
    return text.rlike(rf"^{DECIMAL_PATTERN}\z")


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to [`low`, `high`]. Not suitable for null or NaN, which become `high`."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 when the denominator is 0."""
    return or_zero(F.try_divide(numerator, denominator))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact where a double would lose precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def logistic(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def draw(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the keys and seed to a pseudo-random 64-bit integer that is deterministic across task retries."""
    return F.xxhash64(*keys, F.lit(seed).cast("long"))
