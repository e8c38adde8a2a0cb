"""Expressions for quantities, money and hours. All use decimals with scale 6 to avoid floating-point error."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data type of computed amounts. Uses Spark's maximum precision so that sums over any table do not overflow.
WIDE_AMOUNT = "decimal(38,6)"

# Differences up to this size are treated as rounding error, not as open demand or a mismatch.
TOLERANCE = Decimal("0.01")


def widen(amount: Column | str) -> Column:
    """Cast an amount to `WIDE_AMOUNT`."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast(WIDE_AMOUNT)


def zero_if_null(amount: Column | str) -> Column:
    """Replace null with 0 and cast to `WIDE_AMOUNT`."""
    return widen(F.coalesce(amount, F.lit(0)))


def total(amount: Column | str) -> Column:
    """Sum an amount over a group, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def clamp_to_non_negative(amount: Column) -> Column:
    """Replace negative and null amounts with 0 and cast to `WIDE_AMOUNT`."""
    return widen(F.greatest(amount, F.lit(0)))


def multiply(amount: Column, factor: Column) -> Column:
    """Multiply an amount by a factor, rounding half up to six decimal places.

    Widening first makes Spark round the exact product directly to six places. With narrower inputs it
    would round to ten or eleven places first, and double rounding can be off by one in the last digit.
    """
    return widen(F.round(widen(amount) * factor, 6))
