"""Detect the semantic roles of the columns in an epidemiological table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from millrace.operators.columns import TEMPORAL_TYPES, columns_of_type, find_column

# Source column aliases for each role.
ROLE_ALIASES = {
    "confirmed": ("confirmed", "cases"),
    "deaths": ("deaths", "death"),
    "recovered": ("recovered", "recovery", "recoveries"),
    "active": ("active",),
    "population": ("population", "pop"),
    "date": ("date", "dt"),
    "country": ("country", "nation", "location"),
    "province": ("province", "state"),
}
_ROLE_TYPES = {
    "date": (StringType, *TEMPORAL_TYPES),
    "country": (StringType,),
    "province": (StringType,),
}


@dataclass(frozen=True)
class CaseColumns:
    """The column name for each role, or None if the table has no such column."""

    confirmed: str | None = None
    deaths: str | None = None
    recovered: str | None = None
    active: str | None = None
    population: str | None = None
    date: str | None = None
    country: str | None = None
    province: str | None = None

    @classmethod
    def detect(cls, df: DataFrame, **overrides: str | None) -> CaseColumns:
        """Detect each role by alias among columns of a compatible type. `overrides` take precedence."""
        role_columns = dict(overrides)
        # Resolve the more specific 'active' role first, since 'active_cases' also matches an alias of 'confirmed'.
        for role in sorted(ROLE_ALIASES, key=lambda role: role != "active"):
            candidates = columns_of_type(df, *_ROLE_TYPES.get(role, (NumericType,)))
            unassigned = [
                name for name in candidates if name not in role_columns.values()
            ]
            role_columns.setdefault(role, find_column(unassigned, ROLE_ALIASES[role]))
        return cls(**role_columns)

    @property
    def area(self) -> list[str]:
        """The geographic key columns that identify a series."""
        return [name for name in (self.country, self.province) if name]

    def names(self, *roles: str) -> list[str] | None:
        """Return the column names for `roles`, or None if any is missing."""
        names = [getattr(self, role) for role in roles]
        return names if all(names) else None
