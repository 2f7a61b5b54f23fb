"""Arithmetic on counts that avoids overflow and double rounding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# For scaled numerators up to this magnitude, floating-point division yields a rounding tie only if exact division does.
_EXACT_DOUBLE_LIMIT = float(2**51)


def ratio(numerator: Column, denominator: Column, per: float = 1.0) -> Column:
    """Return `numerator * per / denominator` as a double, or null for a null input or zero denominator."""
    return F.try_divide(numerator.cast("double") * float(per), denominator)


def difference(total: Column, *parts: Column) -> Column:
    """Subtract `parts` from `total` and return a double. Integer subtraction is exact unless it would overflow."""
    exact = reduce(F.try_subtract, parts, total)
    return F.coalesce(
        exact.cast("double"), reduce(F.try_subtract, parts, total.cast("double"))
    )


def rounded_quotient(
    numerator: Column, divisor: Column, scale: int, half_even: bool
) -> Column:
    """Round the exact quotient of two integers to `scale` decimal places. Return a double, or null for a zero divisor.

    Ties round to even if `half_even` is set, and away from zero otherwise.
    """
    scale_factor = 10**scale
    scaled = numerator * float(scale_factor)
    quotient = F.try_divide(scaled, divisor)
    double_result = (
        F.rint(quotient) if half_even else F.round(quotient)
    ) / scale_factor + 0.0

    decimal_scaled = numerator.cast("decimal(19,0)") * scale_factor
    decimal_divisor = divisor.cast("decimal(19,0)")
    remainder = F.try_mod(decimal_scaled, decimal_divisor)
    truncated = F.try_divide(decimal_scaled - remainder, decimal_divisor).cast(
        "decimal(25,0)"
    )
    tie_offset = F.abs(remainder) * 2 - F.abs(decimal_divisor)
    round_away = (
        (tie_offset > 0) | ((tie_offset == 0) & (truncated % 2 != 0))
        if half_even
        else tie_offset >= 0
    )
    decimal_result = (
        truncated + F.when(round_away, F.signum(quotient).cast("int")).otherwise(0)
    ) / scale_factor
    return F.when(
        F.abs(scaled) > _EXACT_DOUBLE_LIMIT, decimal_result.cast("double")
    ).otherwise(double_result)
