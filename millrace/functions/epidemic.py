"""Metrics derived from cumulative case counts. A null input or zero divisor returns null unless noted otherwise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.arithmetic import difference, ratio


def per_million(count: Column, population: Column) -> Column:
    """Return cases or deaths per million people."""
    return ratio(count, population, 1e6)


def mortality_rate(deaths: Column, confirmed: Column) -> Column:
    """Return deaths as a percentage of confirmed cases."""
    return ratio(deaths, confirmed, 100)


def recovery_rate(recovered: Column, confirmed: Column) -> Column:
    """Return recoveries as a percentage of confirmed cases."""
    return ratio(recovered, confirmed, 100)


def active_cases(confirmed: Column, recovered: Column, deaths: Column) -> Column:
    """Return confirmed cases minus recoveries and deaths."""
    return difference(confirmed, recovered, deaths)


def case_fatality_rate(deaths: Column, recovered: Column) -> Column:
    """Return deaths as a percentage of closed cases (recoveries plus deaths)."""
    return ratio(deaths, recovered.cast("double") + deaths, 100)


def daily_new(count: Column, previous: Column) -> Column:
    """Return the increase in a cumulative count since the previous report, or 0 for downward revisions and nulls."""
    return F.greatest(difference(count, previous), F.lit(0.0))


def doubling_time(count: Column, previous: Column) -> Column:
    """Return the doubling time in reporting periods at the latest growth rate. Null unless a positive count grew."""
    growth_rate = F.log(F.try_divide(count, previous))
    return F.when(
        (previous > 0) & (count > previous),
        F.try_divide(F.lit(math.log(2)), growth_rate),
    )


def cap_at_total(count: Column, total: Column) -> Column:
    """Cap `count` at `total`. Unlike `least`, this returns `count` unchanged if either input is null."""
    return F.when(count > total, total).otherwise(count)
