"""Conform source rows to a table spec: reject invalid rows, deduplicate by key, and cast to the declared types."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from millrace.functions.names import ROW_ID, named, quoted
from millrace.functions.parsing import coerce_to_type
from millrace.operators.columns import (
    coerce_numeric,
    convert_columns,
    require_columns,
    require_columns_not_null,
)
from millrace.operators.dedupe import dedupe_by_key
from millrace.storage.schema import TableSpec
from millrace.storage.summary import ObservedMetrics

_REJECTED = "_rejected"
_COPIES = "_copies"
_FITTED = "_fitted_"


@dataclass(frozen=True)
class DeliveryCounts:
    """Row counts for a delivery. `rows_read` is the sum of the rejected, duplicate and accepted rows.

    rejected_by_column: rejected rows, grouped by the first required column that was null or failed to cast.
    misfits_by_column: values in accepted rows that became null because they failed to cast.
    """

    rows_read: int = 0
    rows_rejected: int = 0
    rows_duplicate: int = 0
    rows_accepted: int = 0
    rejected_by_column: dict[str, int] = field(default_factory=dict)
    misfits_by_column: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Delivery:
    """A batch of source rows to load into a table.

    `source` has a row id and the table's column names, with any types; optional columns may be absent. `derive` may
    add columns after deduplication, before optional columns are cast. `supplied_by` maps each column that only some
    rows provide to a predicate selecting those rows. Set `mostly_unique` when the source is materialized and has few
    duplicate keys, which makes it cheaper to identify those keys first.
    """

    source: DataFrame
    spec: TableSpec
    derive: Callable[[DataFrame], DataFrame] | None = None
    supplied_by: Mapping[str, Column] = field(default_factory=dict)
    mostly_unique: bool = False

    def __post_init__(self) -> None:
        require_columns(
            self.source,
            [ROW_ID, *self._required],
            f"The input for table {self.spec.name}",
        )

    @classmethod
    def combined(cls, parts: Sequence[Delivery]) -> Delivery:
        """Union several deliveries for the same table, in order.

        For each key, a column takes its value from the first row among the parts that have that column, so files
        that each hold one metric merge into complete rows.
        """
        if len(parts) == 1:
            return parts[0]
        sources = [part._with_required_fitted() for part in parts]
        names = dict.fromkeys(
            name for source in sources for name in source.columns if name != ROW_ID
        )
        source_indices = {
            name: [i for i, source in enumerate(sources) if name in source.columns]
            for name in names
        }
        type_conflicts = [
            name
            for name in names
            if len({sources[i].schema[name].dataType for i in source_indices[name]}) > 1
        ]
        aligned_dfs = [
            convert_columns(
                source, type_conflicts, lambda value, _: value.cast("string")
            ).withColumn(
                ROW_ID,
                F.struct(
                    F.lit(i).alias("part"), named(ROW_ID).cast("long").alias("line")
                ),
            )
            for i, source in enumerate(sources)
        ]
        union_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
        )
        supplied_by = {
            name: named(ROW_ID)["part"].isin(indices)
            for name, indices in source_indices.items()
            if len(indices) < len(parts)
        }
        return replace(parts[0], source=union_df, supplied_by=supplied_by)

    def rows(self) -> DataFrame:
        """Return the accepted rows, one per key, cast to the declared types and without the surrogate key."""
        cast_columns = [
            name
            for name in self._required
            if self.source.schema[name].dataType != self.spec.columns[name]
        ]
        valid_df = require_columns_not_null(
            self._with_required_fitted(), self._required, parsed=cast_columns
        )
        return self._project(
            self._with_optional_fitted(self._firsts(valid_df, self.spec.key))
        )

    def rejected(self) -> DataFrame:
        """Return the rejected source rows unchanged, with the first failing column's name in `rejected_for`."""
        reasons = [
            F.when(self._fitted(self.source, name).isNull(), name)
            for name in self._required
        ]
        return self.source.withColumn("rejected_for", F.coalesce(*reasons)).filter(
            "rejected_for IS NOT NULL"
        )

    def counted(self) -> tuple[DataFrame, Callable[[], DeliveryCounts]]:
        """Return the same rows as `rows()`, plus a callback that returns the counts once they have been written.

        Rejected rows go through the same aggregation, collapsed into one group per reason, so all counts
        are exact and need no extra scan of the source.
        """
        flagged_df = self._with_required_fitted().withColumn(
            _REJECTED, _first_null_index(self._required)
        )
        masked_keys = {
            key: F.when(named(_REJECTED).isNull(), named(key)) for key in self.spec.key
        }
        deduped_df = self._firsts(
            flagged_df.withColumns(masked_keys), [*self.spec.key, _REJECTED], _COPIES
        )
        typed_df = self._with_optional_fitted(deduped_df)

        optional = self._optional(typed_df)
        metric_exprs = {"read": f"sum({_COPIES})"}
        for i, name in enumerate(self._required):
            metric_exprs[f"rejected_{name}"] = (
                f"sum(IF({_REJECTED} = {i}, {_COPIES}, 0))"
            )
        for name in optional:
            cast_failed = (
                f"{quoted(name)} IS NOT NULL AND {quoted(_FITTED + name)} IS NULL"
            )
            metric_exprs[f"misfit_{name}"] = (
                f"count_if({_REJECTED} IS NULL AND {cast_failed})"
            )
        metrics = ObservedMetrics(
            typed_df, **{name: F.expr(sql) for name, sql in metric_exprs.items()}
        )
        return self._project(
            metrics.frame.filter(f"{_REJECTED} IS NULL")
        ), lambda: self._counts(metrics.read(), optional)

    @property
    def _required(self) -> list[str]:
        return [*self.spec.key, *self.spec.not_null]

    def _firsts(
        self, df: DataFrame, key: Sequence[str], copies: str | None = None
    ) -> DataFrame:
        return dedupe_by_key(
            df,
            key,
            copies=copies,
            supplied_by=self.supplied_by,
            mostly_unique=self.mostly_unique,
        )

    def _optional(self, df: DataFrame) -> list[str]:
        return [
            name
            for name in self.spec.loaded_columns
            if name in df.columns and name not in self._required
        ]

    def _fitted(self, df: DataFrame, name: str) -> Column:
        return coerce_to_type(
            named(name), df.schema[name].dataType, self.spec.columns[name]
        )

    def _with_required_fitted(self) -> DataFrame:
        return self.source.withColumns(
            {name: self._fitted(self.source, name) for name in self._required}
        )

    def _with_optional_fitted(self, deduped_df: DataFrame) -> DataFrame:
        """Cast optional columns on deduplicated rows only, keeping the pre-cast values to detect cast failures."""
        deduped_df = self.derive(deduped_df) if self.derive else deduped_df
        optional = self._optional(deduped_df)
        numeric_columns = [
            name
            for name in optional
            if isinstance(self.spec.columns[name], NumericType)
        ]
        parsed_df = coerce_numeric(deduped_df, numeric_columns)
        return parsed_df.withColumns(
            {_FITTED + name: self._fitted(parsed_df, name) for name in optional}
        )

    def _project(self, typed_df: DataFrame) -> DataFrame:
        exprs = {
            name: f"CAST(NULL AS {dtype.simpleString()})"
            for name, dtype in self.spec.loaded_columns.items()
        }
        exprs |= {name: quoted(name) for name in self._required}
        exprs |= {name: quoted(_FITTED + name) for name in self._optional(typed_df)}
        return typed_df.selectExpr(
            *[f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
        )

    def _counts(
        self, metrics: Mapping[str, int], optional: Sequence[str]
    ) -> DeliveryCounts:
        rejected = {
            name: count
            for name in self._required
            if (count := metrics[f"rejected_{name}"])
        }
        rows_rejected = sum(rejected.values())
        # Each rejection reason produces one group; every other group is an accepted row.
        rows_accepted = metrics["rows"] - len(rejected)
        return DeliveryCounts(
            rows_read=metrics["read"],
            rows_rejected=rows_rejected,
            rows_duplicate=metrics["read"] - rows_rejected - rows_accepted,
            rows_accepted=rows_accepted,
            rejected_by_column=rejected,
            misfits_by_column={
                name: count for name in optional if (count := metrics[f"misfit_{name}"])
            },
        )


def _first_null_index(names: Sequence[str]) -> Column:
    """Return the zero-based index of the first null column, or null if there is none."""
    return F.coalesce(
        *[F.when(named(name).isNull(), i) for i, name in enumerate(names)]
    )
