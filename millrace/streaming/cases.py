"""Tables updated incrementally from a stream of case reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.epidemic import mortality_rate, per_million
from millrace.functions.names import ROW_ID, named
from millrace.operators.columns import coerce_date, require_columns_not_null
from millrace.operators.dedupe import dedupe_by_key
from millrace.operators.features import MOVING_AVERAGE_ROWS, add_trends
from millrace.operators.hot_keys import reduce_in_shards
from millrace.operators.roles import CaseColumns
from millrace.operators.series import Series
from millrace.operators.validation import ViolationCounts
from millrace.session import repartition_by_keys
from millrace.storage.batches import KeyedTable
from millrace.storage.scratch import materialize, materialize_with_month_filter
from millrace.storage.workspace import Workspace
from millrace.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob

AREA_KEY = ["country", "province"]


class LatestCases(StreamJob):
    """Maintains the latest revision of each area's most recent daily report. State is one row per area."""

    name = "latest_cases"
    feed = "case_reports"
    defaults = ROCKSDB_STATE_CONFIG

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        schema = (
            "country string, province string, report_date date, line_no bigint, confirmed bigint, deaths bigint, "
            "recovered bigint, cases_per_million double, mortality_rate double"
        )
        self.table = KeyedTable(self.spark, self.folder, schema, AREA_KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        valid_df = _filter_valid_reports(stream_df).filter("confirmed IS NOT NULL")
        report = F.struct(
            "report_date",
            "last_update",
            ROW_ID,
            "confirmed",
            "deaths",
            "recovered",
            "population",
        )
        latest_df = (
            valid_df.groupBy(*AREA_KEY)
            .agg(F.max(report).alias("latest"))
            .select(*AREA_KEY, "latest.*")
        )
        return latest_df.withColumns(
            {
                "cases_per_million": per_million(
                    named("confirmed"), named("population")
                ),
                "mortality_rate": mortality_rate(named("deaths"), named("confirmed")),
            }
        )


class CaseTrends(StreamJob):
    """Maintains new cases, doubling time and the moving average per area and day, using each day's first report.

    A report, however late, affects its own date and the next six stored dates. A small calendar index holds a bitmap
    of stored days per area and month, and identifies the months adjacent to a batch's dates. Only the required months
    are read, and only the affected days are upserted.
    """

    name = "case_trends"
    feed = "case_reports"
    _KEY = [*AREA_KEY, "month", "report_date"]
    _MONTH = [*AREA_KEY, "month"]

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        schema = (
            "country string, province string, month date, report_date date, confirmed bigint, new_cases double, "
            "doubling_time double, confirmed_7d_ma double, line_no bigint"
        )
        self.table = KeyedTable(
            self.spark, self.folder, schema, self._KEY, sorted_by="month"
        )
        calendar_schema = "country string, province string, month date, days int"
        self.calendar = KeyedTable(
            self.spark,
            workspace.path("current", "case_calendar"),
            calendar_schema,
            self._MONTH,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return _filter_valid_reports(stream_df).select(
            *AREA_KEY, "report_date", ROW_ID, "confirmed"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        reports_df = materialize(
            batch_df.withColumn("month", F.trunc("report_date", "MM")), "reports"
        )
        incoming_df = materialize(
            reduce_in_shards(
                reports_df, self._MONTH, partial(dedupe_by_key, key=self._KEY)
            ),
            "days",
        )
        months_df, month_filter = materialize_with_month_filter(
            self._months_needed(incoming_df), "months", "month"
        )
        # Setting a bit is idempotent, so the calendar can safely be ahead of the table when a batch is replayed.
        self.calendar.write(months_df.filter("is_touched"), batch_id)
        existing_df = self.table.read(
            matching=months_df.select(*self._MONTH), where=month_filter
        ).select(*incoming_df.columns)
        combined_df = existing_df.withColumn("is_new", F.lit(False)).union(
            incoming_df.withColumn("is_new", F.lit(True))
        )
        (day_count,) = months_df.agg(F.zeroifnull(F.sum(F.bit_count("days")))).first()
        # Each area now has at most two rows per day, so deduplication and the window functions can share one shuffle.
        deduped_df = dedupe_by_key(
            repartition_by_keys(combined_df, day_count, *AREA_KEY), self._KEY
        )
        trailing_window = (
            Window.partitionBy(*AREA_KEY)
            .orderBy(F.asc_nulls_last("report_date"))
            .rowsBetween(1 - MOVING_AVERAGE_ROWS, 0)
        )
        trends_df = add_trends(
            deduped_df,
            Series(AREA_KEY, ["report_date"]),
            "confirmed",
            averaged=["confirmed"],
        )
        return trends_df.withColumn(
            "is_affected", F.max("is_new").over(trailing_window)
        ).filter("is_affected")

    def read(self) -> DataFrame:
        return self.table.read().drop(ROW_ID, "month")

    def _months_needed(self, incoming_df: DataFrame) -> DataFrame:
        """Return each area's months with incoming rows, plus months separated from them by under six stored days."""
        day_bitmap = F.bit_or(F.expr("shiftleft(1, day(report_date) - 1)")).alias(
            "days"
        )
        touched_df = incoming_df.groupBy(*self._MONTH).agg(
            day_bitmap, F.lit(True).alias("is_touched")
        )
        existing_df = self.calendar.read(
            matching=incoming_df.select(*AREA_KEY).distinct()
        ).withColumn("is_touched", F.lit(False))
        months_df = (
            existing_df.unionByName(touched_df)
            .repartition(*AREA_KEY)
            .groupBy(*self._MONTH)
        )
        months_df = months_df.agg(
            F.bit_or("days").alias("days"), F.max("is_touched").alias("is_touched")
        )

        def is_near_touched_month(order: Column) -> Column:
            window = Window.partitionBy(*AREA_KEY).orderBy(order)
            day_count = F.bit_count("days")
            running_total = F.sum(day_count).over(window)
            return (
                running_total
                - day_count
                - F.max(F.when(named("is_touched"), running_total)).over(window)
                < MOVING_AVERAGE_ROWS - 1
            )

        return months_df.withColumn(
            "is_needed",
            is_near_touched_month(F.asc("month"))
            | is_near_touched_month(F.desc("month")),
        ).filter("is_needed")


class ValidationCounts(StreamJob):
    """Counts total reports and reports violating each rule, per update date. State is one row per day."""

    name = "validation_counts"
    feed = "case_reports"

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        schema = (
            "update_day date, reports bigint, bad_dates bigint, missing_critical bigint, negative_rows bigint, "
            "deaths_exceed_cases bigint, recovered_exceed_cases bigint, active_cases_mismatch bigint, "
            "unrealistic_population bigint"
        )
        self.table = KeyedTable(self.spark, self.folder, schema, ["update_day"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        violations = ViolationCounts.of(stream_df, CaseColumns.detect(stream_df))
        row_violations = {
            **vars(violations),
            "negative_rows": violations.negative_cells,
        }
        counts = [
            F.count_if(row_violations[name] > 0).alias(name)
            for name in self.table.schema.names
            if name in row_violations
        ]
        grouped_by_day = stream_df.groupBy(
            named("last_update").cast("date").alias("update_day")
        )
        return grouped_by_day.agg(F.count("*").alias("reports"), *counts)


def _filter_valid_reports(reports_df: DataFrame) -> DataFrame:
    """Return the reports with a non-null country and a valid date."""
    parsed_df = coerce_date(reports_df, ["report_date"])
    return require_columns_not_null(
        parsed_df, ["country", "report_date"], parsed=["report_date"]
    )
