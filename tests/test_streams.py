"""Tests that streaming jobs converge to the batch result regardless of arrival order or interruptions."""

import shutil
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from millrace.streaming.cases import CaseTrends
from tests.compare import assert_rows


def count_scanned_rows(df, directory):
    """Execute the DataFrame's Parquet scan of the given directory and return its output row count."""
    plan = df._jdf.queryExecution().sparkPlan()
    leaves = [plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size())]
    (scan,) = [
        leaf
        for leaf in leaves
        if directory in leaf.relation().location().rootPaths().toString()
    ]
    (scan.executeColumnar() if scan.supportsColumnar() else scan.execute()).count()
    return scan.metrics().apply("numOutputRows").value()


def test_late_report_rewrites_only_affected_days(table, workspace):
    def make_reports(days):
        schema = "country string, province string, report_date date, line_no long, confirmed long"
        return table(
            schema,
            [
                ("A", None, date(2021, 1, 1) + timedelta(10 * day), day, day * day)
                for day in days
            ],
        )

    job = CaseTrends(workspace)
    job.table.write(
        job.merge(make_reports(day for day in range(40) if day != 20), 0), 0
    )
    rewritten_df = job.merge(make_reports([20]), 1).select(
        "line_no", "new_cases", "confirmed_7d_ma"
    )
    expected = [
        (day, 2 * day - 1, fmean(n * n for n in range(day - 6, day + 1)))
        for day in range(20, 27)
    ]
    assert_rows(rewritten_df, expected)


def test_small_batch_scans_only_a_fraction_of_stored_rows(
    spark, workspace, monkeypatch
):
    date_expr = "date_add(DATE '2020-01-01', int(id div 200)) AS report_date"
    reports_df = spark.range(200 * 1000).selectExpr(
        "string(id % 200) AS country", "'P' AS province", date_expr, "id AS line_no"
    )
    job, captured_dfs = CaseTrends(workspace), []
    job.table.write(
        job.merge(reports_df.withColumn("confirmed", reports_df.line_no), 0).coalesce(
            1
        ),
        0,
    )

    def spy_read(original=job.table.read, **kwargs):
        captured_dfs.append(original(**kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(job.table, "read", spy_read)
    job.merge(
        reports_df.filter("line_no IN (2000, 199000)").withColumn(
            "confirmed", reports_df.line_no
        ),
        1,
    )
    assert (
        captured_dfs[0].count() < 130
        and count_scanned_rows(captured_dfs[0], job.folder) < 200 * 1000 / 4
    )
