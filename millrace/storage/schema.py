"""Target table definitions: column types and the constraints enforced during loads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from millrace.functions.names import quoted

TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()


class Constraint(NamedTuple):
    """A 'primary_key', 'not_null', 'unique' or 'foreign_key' constraint on one or more columns."""

    kind: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and partitioning of a target table.

    columns: column names and types, in table order.
    key: non-nullable columns that uniquely identify a row.
    serial: a non-nullable surrogate key column, generated during the load.
    not_null: additional non-nullable columns.
    foreign_keys: maps a column to the table it references. The referenced column has the same name.
    defaults: maps a column to the SQL literal used when a write omits it.
    partition_by: partition columns, which must come last in `columns`.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    serial: str | None = None
    not_null: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        unknown_columns = {
            *self.required,
            *self.foreign_keys,
            *self.defaults,
            *self.partition_by,
        } - set(self.columns)
        if unknown_columns:
            raise ValueError(
                f"Table {self.name} has constraints on undeclared columns {sorted(unknown_columns)}"
            )

    @classmethod
    def from_schema(cls, name: str, schema: StructType, **constraints) -> TableSpec:
        """Build a table spec from a DataFrame schema."""
        return cls(
            name, {column.name: column.dataType for column in schema}, **constraints
        )

    @property
    def required(self) -> tuple[str, ...]:
        """The names of the non-nullable columns."""
        return (*([self.serial] if self.serial else []), *self.key, *self.not_null)

    @property
    def constraints(self) -> list[Constraint]:
        """The constraints for a relational database. If `serial` is set, it is the primary key and `key` is unique."""
        keys = [key for key in ((self.serial,), self.key) if any(key)]
        return [
            *map(Constraint, ("primary_key", "unique"), keys),
            *(Constraint("not_null", (name,)) for name in self.required),
            *(Constraint("foreign_key", (name,)) for name in self.foreign_keys),
        ]

    @property
    def loaded_columns(self) -> dict[str, DataType]:
        """The columns loaded from the source: all except the serial column."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name != self.serial
        }

    def column_ddl(self) -> str:
        """Return the column definitions for a CREATE TABLE statement."""
        return ", ".join(
            f"{quoted(name)} {data_type.simpleString()}"
            + (f" DEFAULT {self.defaults[name]}" if name in self.defaults else "")
            for name, data_type in self.columns.items()
        )
