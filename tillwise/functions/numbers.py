"""Exact monetary arithmetic and ratio comparisons that tolerate floating-point error.

Monetary amounts are summed as decimals so that a sale and its return cancel exactly. Ratios are doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, ceil, coalesce, lit, try_divide

from tillwise.schema import MONEY_TOTAL

# Offered discounts are multiples of this percentage.
DISCOUNT_STEP_PERCENT = 5

# Larger than the relative error of a few operations on doubles, but smaller than any real price difference.
FLOAT_TOLERANCE = 1e-14


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_or_zero(amount: Column | str) -> Column:
    """Cast `amount` to `MONEY_TOTAL`, replacing null with zero."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def multiply_money(amount: Column, count: Column) -> Column:
    """Multiply an amount by a count, narrowing the operand types so Spark does not reduce the result's scale."""
    return amount.cast("decimal(27,13)") * count.cast("decimal(10,0)")


def money_mean(total: Column, count: Column, factor: float = 1) -> Column:
    """Return `total * factor / count`, using decimal division so that equal means yield identical doubles."""
    scaled_total = total.cast("decimal(32,13)") * lit(Decimal(str(factor)))
    return try_divide(scaled_total, count).cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def exceeds_with_tolerance(value: Column, limit: Column) -> Column:
    """Return whether `value` exceeds `limit` by more than the relative floating-point tolerance."""
    return value > limit + F.abs(limit) * FLOAT_TOLERANCE


def round_half_away(value: Column) -> Column:
    """Round to the nearest integer, with ties rounded away from zero."""
    return F.round(value * (1 + FLOAT_TOLERANCE)).cast("long")


def discount_depth(fraction: Column) -> Column:
    """Convert a discount fraction to a percentage, rounded up to a step. Exact multiples are unchanged."""
    steps = fraction * (100 / DISCOUNT_STEP_PERCENT)
    return ceil(steps - F.abs(steps) * FLOAT_TOLERANCE) * float(DISCOUNT_STEP_PERCENT)


def descending_id_key(identifier: Column | str) -> Column:
    """Return an ascending sort key that puts the highest ID first. Unlike negation, it cannot overflow."""
    return bitwise_not(identifier)
