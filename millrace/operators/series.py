"""Skew-tolerant window computations over ordered series of any length.

A window function processes each series in one task, which fails when a single series holds much or all of the
table. `Series.measure` detects long series and splits them into segments of consecutive rows. Windows then run
per segment, and cross-segment state (a few preceding rows, the nearest non-null value, a running total) is
computed from a summary with about one row per segment. Results do not depend on the segment boundaries, and a
table without long series uses a plain window with a single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.names import named, quoted, quote_identifiers
from millrace.operators.joins import null_safe_join
from millrace.operators.segments import SEGMENT, Segments
from millrace.session import is_large, repartition_by_keys

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class Series:
    """Rows partitioned by `keys` (null-safe) and sorted by `order`, nulls last. Without keys, the table is one series.

    Construct it directly only when the series length is bounded, for example by a date range.
    """

    keys: Sequence[str]
    order: Sequence[str]
    segments: Segments | None = None
    measured_rows: int | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Build a `Series` for `df`, segmenting any series that is too long for one task."""
        return cls(keys, order, *Segments.measure(df, keys, order))

    @property
    def is_cut(self) -> bool:
        """Whether any series is split across multiple tasks."""
        return self.segments is not None

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition `df` for the window functions. Grouping by all columns afterwards needs no further shuffle."""
        if self.is_cut:
            return self._by_segment(self.segments.assign(df))
        return repartition_by_keys(df, self.measured_rows or 0, *self._group())

    def look_back(
        self,
        df: DataFrame,
        input_columns: Sequence[str],
        lookback_rows: int,
        build_exprs: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add the window columns from `build_exprs`, which may read `input_columns` up to `lookback_rows` rows back."""
        window_exprs = dict(build_exprs(self._window()))
        if not self.is_cut:
            return self._in_bounded_tasks(df).withColumns(window_exprs)
        segmented_df = self.segments.assign(df)
        padded_df = segmented_df.unionByName(
            self._lead_ins(segmented_df, input_columns, lookback_rows),
            allowMissingColumns=True,
        )
        return (
            self._by_segment(padded_df)
            .withColumns(window_exprs)
            .filter("_lead_in IS NULL")
            .drop("_lead_in", SEGMENT)
        )

    def fill_gaps(
        self,
        df: DataFrame,
        interpolate: Sequence[str] = (),
        forward: Sequence[str] = (),
    ) -> DataFrame:
        """Fill nulls from the nearest non-null values in the series, regardless of gap length.

        `interpolate` columns are cast to double and linearly interpolated by row position; leading and trailing
        nulls take the nearest value. `forward` columns are forward-filled.
        """
        if not interpolate and not forward:
            return df
        # Pack each value and its position into a struct so that one window lookup returns both.
        point_columns = {
            name: f"_known_{i}" for i, name in enumerate([*interpolate, *forward])
        }
        lookups = [(point, "before") for point in point_columns.values()] + [
            (point_columns[name], "after") for name in interpolate
        ]

        window = self._window()
        input_df = self.arrange(df) if self.is_cut and SEGMENT not in df.columns else df
        cast_exprs = {name: named(name).cast("double") for name in interpolate}
        points_df = input_df.withColumns(
            {**cast_exprs, "_position": F.row_number().over(window).cast("double")}
        ).selectExpr(
            "*",
            *[
                f"{_point_sql(quoted(name), '_position')} AS {point}"
                for name, point in point_columns.items()
            ],
        )
        neighbours_df = points_df.withColumns(
            {
                f"{point}_{direction}": _nearest_non_null(point, direction, window)
                for point, direction in lookups
            }
        )
        if self.is_cut:
            neighbours_df = self._with_segment_summary(
                neighbours_df, self._nearest_in_other_segments(points_df, lookups)
            ).withColumns(
                {
                    f"{point}_{direction}": F.expr(
                        f"coalesce({point}_{direction}, {point}_{direction}_beyond)"
                    )
                    for point, direction in lookups
                }
            )

        fill_exprs = {
            name: f"coalesce({quoted(name)}, {point_columns[name]}_before.value)"
            for name in forward
        }
        fill_exprs |= {
            name: _linear_interpolation_sql(quoted(name), point_columns[name])
            for name in interpolate
        }
        return neighbours_df.selectExpr(
            *[
                f"{fill_exprs.get(name, quoted(name))} AS {quoted(name)}"
                for name in df.columns
            ]
        )

    def running_total(
        self,
        df: DataFrame,
        weight: Column,
        cumulative_column: str,
        total_column: str | None = None,
    ) -> DataFrame:
        """Add the inclusive cumulative sum of a non-null `weight`, plus the series total if `total_column` is set."""
        sum_exprs = {
            cumulative_column: F.sum(weight).over(
                self._window().rowsBetween(*_CUMULATIVE_FRAME)
            )
        }
        if total_column:
            sum_exprs[total_column] = F.sum(weight).over(
                self._window().rowsBetween(*_UNBOUNDED_FRAME)
            )
        if not self.is_cut:
            return self._in_bounded_tasks(df).withColumns(sum_exprs)
        segmented_df = self.segments.assign(df)
        summary_window = self._across_segments()
        segment_sum = F.sum(weight)
        offsets_df = (
            segmented_df.filter(self.segments.is_long)
            .groupBy(*self._group())
            .agg(
                (F.sum(segment_sum).over(summary_window) - segment_sum).alias(
                    "_before"
                ),
                (
                    F.sum(segment_sum).over(
                        summary_window.rowsBetween(*_UNBOUNDED_FRAME)
                    )
                    - segment_sum
                ).alias("_elsewhere"),
            )
        )
        partial_sums_df = self._with_segment_summary(
            self._by_segment(segmented_df).withColumns(sum_exprs), offsets_df
        )
        column_offsets = zip(sum_exprs, ["_before", "_elsewhere"])
        totals_df = partial_sums_df.withColumns(
            {
                name: named(name) + F.zeroifnull(offset)
                for name, offset in column_offsets
            }
        )
        return totals_df.drop("_before", "_elsewhere", SEGMENT)

    def _in_bounded_tasks(self, df: DataFrame) -> DataFrame:
        """Repartition large tables, for which the fixed partition count of a window's own shuffle is too low."""
        return (
            self.arrange(df)
            if is_large(df.sparkSession, self.measured_rows or 0)
            else df
        )

    def _by_segment(self, segmented_df: DataFrame) -> DataFrame:
        """Assign segments to partitions round-robin. They are equal in size and too few for hashing to balance."""
        return segmented_df.repartitionById(self.segments.tasks, SEGMENT)

    def _lead_ins(
        self, segmented_df: DataFrame, input_columns: Sequence[str], lookback_rows: int
    ) -> DataFrame:
        """Return copies of the `lookback_rows` rows preceding each segment, flagged as `_lead_in`."""
        overlap_columns = quote_identifiers(
            dict.fromkeys(
                name for name in [*self.order, *input_columns] if name not in self.keys
            )
        )
        reverse_window = Window.partitionBy(*self._group()).orderBy(
            *[named(name).desc_nulls_first() for name in self.order]
        )
        tails_df = (
            segmented_df.filter(self.segments.is_long)
            .select(
                *self._group(),
                *overlap_columns,
                F.row_number().over(reverse_window).alias("_from_end"),
            )
            .filter(f"_from_end <= {lookback_rows}")
        )
        tails_window = self._across_segments(F.desc("_from_end"))
        return (
            tails_df.select(
                *self._group(),
                F.collect_list(F.struct(*overlap_columns))
                .over(tails_window.rowsBetween(-lookback_rows, -1))
                .alias("_earlier"),
                (F.lag(SEGMENT).over(tails_window) != named(SEGMENT)).alias(
                    "_opens_segment"
                ),
            )
            .filter("_opens_segment")
            .select(*self._group(), F.inline("_earlier"), F.lit(True).alias("_lead_in"))
        )

    def _nearest_in_other_segments(
        self, points_df: DataFrame, lookups: Sequence[tuple[str, str]]
    ) -> DataFrame:
        """Find the nearest non-null point outside each segment per lookup, with positions relative to that segment."""
        summary_window = self._across_segments()
        directions = {f"{point}_{direction}": direction for point, direction in lookups}
        boundary_exprs = [
            F.expr(f"{_boundary_point_sql(point, direction)} AS {point}_{direction}")
            for point, direction in lookups
        ]
        return (
            points_df.filter(self.segments.is_long)
            .groupBy(*self._group())
            .agg(F.count("*").alias("_rows"), *boundary_exprs)
            .withColumn("_offset", F.sum("_rows").over(summary_window) - named("_rows"))
            .withColumns(
                {
                    name: _nearest_non_null(
                        _shift_point_sql(name, "_offset"), direction, summary_window
                    )
                    for name, direction in directions.items()
                }
            )
            .select(
                *self._group(),
                *[
                    F.expr(f"{_shift_point_sql(name, '-_offset')} AS {name}_beyond")
                    for name in directions
                ],
            )
        )

    def _with_segment_summary(self, df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Broadcast join the summary. It is small: one row per segment, and `Segments` bounds the segment count."""
        return null_safe_join(
            df, F.broadcast(summary_df), [*self.keys, SEGMENT], "left"
        )

    def _group(self) -> list[Column]:
        return [
            named(name) for name in [*self.keys, *([SEGMENT] if self.is_cut else [])]
        ]

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._group()).orderBy(
            *[named(name).asc_nulls_last() for name in self.order]
        )

    def _across_segments(self, *secondary_order: Column) -> WindowSpec:
        """Return a window over the per-segment summary rows of each long series."""
        return Window.partitionBy(*map(named, self.keys), named(SEGMENT) >= 0).orderBy(
            SEGMENT, *secondary_order
        )


def _nearest_non_null(sql: str, direction: str, window: WindowSpec) -> Column:
    """Return the nearest non-null value 'before' or 'after' the current row."""
    if direction == "before":
        return F.expr(f"last({sql}, true)").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
    # Spark re-evaluates an unbounded following frame for every row, so `first` would be quadratic.
    return F.expr(f"lead({sql}) IGNORE NULLS").over(window)


def _point_sql(value: str, position: str) -> str:
    """Build SQL for a struct of `value` and `position`, or null if the value is null."""
    return (
        f"IF({value} IS NULL, NULL, struct({value} AS value, {position} AS position))"
    )


def _boundary_point_sql(point: str, direction: str) -> str:
    """Build a SQL aggregate for a segment's last ('before') or first ('after') non-null point."""
    agg_func = "max" if direction == "before" else "min"
    return _point_sql(
        f"{agg_func}_by({point}.value, {point}.position)",
        f"{agg_func}({point}.position)",
    )


def _shift_point_sql(point: str, offset: str) -> str:
    return _point_sql(f"{point}.value", f"{point}.position + {offset}")


def _linear_interpolation_sql(value: str, point: str) -> str:
    """Build SQL that fills a null by linear interpolation, or with the neighbouring value if there is only one."""
    start, end = (f"{point}_{direction}.value" for direction in ("before", "after"))
    start_pos, end_pos = (
        f"{point}_{direction}.position" for direction in ("before", "after")
    )
    interpolated = f"{start} + ({end} - {start}) * (_position - {start_pos}) / ({end_pos} - {start_pos})"
    return f"coalesce({value}, {interpolated}, {start}, {end})"
