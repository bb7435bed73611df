"""Helpers for numeric columns that may contain null, NaN or infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept "1d", "1f" and hexadecimal.
_NUMBER_PATTERN = (
    r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*\z"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark sorts above infinity)."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def clamp(value: Column, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clamp a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_to_integer(value: Column) -> Column:
    """Round half away from zero. Uses plain arithmetic because ``round`` allocates a decimal for every row."""
    half_even = F.rint(value)
    return half_even + F.signum(value) * (F.abs(value) - F.abs(half_even) == 0.5).cast(
        "int"
    )


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round a value's decimal representation half away from zero. Never returns negative zero."""
    value, scale = as_column(value), 10.0**decimals
    scaled = value * scale
    # Floating-point scaling error only matters near a tie, so fall back to decimal rounding only there.
    far_from_tie = 0.5 - F.abs(scaled - F.rint(scaled)) > F.abs(scaled) * 2.0**-50
    return (
        F.when(far_from_tie & is_finite(scaled), F.rint(scaled) / scale).otherwise(
            F.round(value, decimals)
        )
        + 0.0
    )


def parse_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation, NaN or infinity as a double. Return null for any other input."""
    text = as_column(text)
    # The cast is too lenient only with these letters and with leading or trailing control characters.
    safe_to_cast = (F.ascii(text) > ord(" ")) & (
        F.ascii(F.substring(text, -1, 1)) > ord(" ")
    )
    for letter in "dDfFxX":
        safe_to_cast &= ~text.contains(letter)
    return F.when(safe_to_cast | text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def moments(count: Column, mean: Column, m2: Column) -> Column:
    """Build a struct of ``count``, ``mean`` and ``squares`` (M2, the sum of squared deviations from the mean)."""
    return F.struct(count.alias("count"), mean.alias("mean"), m2.alias("squares"))


def merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two samples (Chan, Golub and LeVeque, 1979). Either sample may be empty."""
    count = left["count"] + right["count"]
    delta = F.coalesce(right["mean"] - left["mean"], F.lit(0.0))
    right_weight = F.try_divide(right["count"], count)
    mean = F.coalesce(left["mean"], right["mean"]) + delta * right_weight
    return moments(
        count,
        mean,
        left["squares"]
        + right["squares"]
        + delta * delta * left["count"] * right_weight,
    )


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean norm of a numeric array."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
