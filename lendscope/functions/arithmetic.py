"""Arithmetic with explicit null and division-by-zero handling, independent of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_zero_as_one(dividend: Column, divisor: Column) -> Column:
    """Divide ``dividend`` by ``divisor``, treating a zero divisor as 1."""
    return dividend / F.when(divisor == 0, 1).otherwise(divisor)


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)


def cap_at(value: Column, upper_bound: float | None) -> Column:
    """Clip values to ``upper_bound``, preserving nulls. No cap is applied if the bound is None."""
    return (
        value
        if upper_bound is None
        else F.when(value > upper_bound, upper_bound).otherwise(value)
    )


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("bigint")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Compute a percentage from two counts, rounded half to even to two decimal places.

    Rounding uses integer arithmetic because floating-point error can push an exact tie in either direction.
    """
    basis_points = F.call_function("div", part * 10_000, F.nullif(total, F.lit(0)))
    midpoint_diff = (part * 10_000 - basis_points * total) * 2 - total
    return (
        basis_points
        + flag((midpoint_diff > 0) | ((midpoint_diff == 0) & (basis_points % 2 == 1)))
    ) / 100
