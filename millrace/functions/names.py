"""Helpers for referencing columns whose names contain dots, slashes or spaces, as external file headers often do."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_ID = "line_no"
"""A row's position in its feed. "First" always means the lowest value of this column."""


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name as a SQL identifier."""
    return [quoted(name) for name in names]


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.expr(quoted(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return reduce(
        add,
        [F.when(condition, 1).otherwise(0) for condition in conditions] or [F.lit(0)],
    )
