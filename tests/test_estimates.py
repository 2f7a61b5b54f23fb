"""Tests for approximate aggregates and anomaly detection, checked against exact results and error bounds."""

import numpy as np
import pytest

from millrace.operators.isolation_forest import flag_anomalies
from millrace.operators.matching import UNIT_INTERVAL_FEATURES
from millrace.queries import cleaning, quality, quality_sql
from millrace.queries.epidemic_sql import FINITE_REPORTS
from tests.compare import assert_rows, collect_sorted_rows


def test_approx_outlier_fences_are_within_error_bounds(spark, feeds, duck):
    column_stats = cleaning.approx_outlier_fences(spark, feeds).collect()
    assert [stats.column_name for stats in column_stats] == list(
        cleaning.CASE_NUMERIC_COLUMNS
    )
    for stats in column_stats:
        rows = duck.sql(
            f"SELECT {stats.column_name} AS v FROM {FINITE_REPORTS} WHERE v IS NOT NULL"
        ).fetchall()
        values = np.array(rows, float).ravel()
        if not len(values):
            assert tuple(stats)[1:] == (0, None, None, None, None, None, 0)
            continue
        for quantile, estimate in (
            (0.25, stats.q1),
            (0.5, stats.median),
            (0.75, stats.q3),
        ):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values > estimate).sum() <= (1 - quantile + 0.001) * len(values) + 1
        assert stats.non_null == len(values) and stats.upper_fence == stats.q3 + 1.5 * (
            stats.q3 - stats.q1
        )
        assert (
            stats.outliers
            == ((values < stats.lower_fence) | (values > stats.upper_fence)).sum()
        )


def test_approx_distinct_counts_are_within_tolerance(spark, feeds, duck):
    exact = {
        tuple(row[:4]): row[4]
        for row in duck.sql(quality_sql.EXACT_COLUMN_PROFILES).fetchall()
    }
    estimated = {
        tuple(row[:4]): row[4]
        for row in quality.approx_column_profile(spark, feeds).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
    assert all(
        distinct_count <= row_count - null_count
        for (_, _, row_count, null_count), distinct_count in estimated.items()
    )


def test_isolation_forest_detects_injected_outliers_regardless_of_partitioning(table):
    rng = np.random.default_rng(9)
    inliers = rng.normal(size=(2000, 3)) + rng.choice([-6, 6], (2000, 1))
    # The first three outliers are multivariate: each value is common, but the combination is not.
    outliers = [[6, -6, 6], [-6, 6, 6], [6, 6, -6], [30, 30, 30]]
    rows = [
        (line_no, *map(float, values))
        for line_no, values in enumerate([*outliers, *inliers])
    ] + [(9000, 6.0, 6.0, float("nan"))]
    df = table("line_no long, a double, b double, c double", rows)
    scored_rows = collect_sorted_rows(flag_anomalies(df, ["a", "b", "c"]))
    assert len(scored_rows) == len(rows) and all(0 < row[4] < 1 for row in scored_rows)
    assert all(row[5] for row in scored_rows[: len(outliers)])
    assert sum(row[5] for row in scored_rows) < 0.05 * len(rows)
    assert (
        collect_sorted_rows(flag_anomalies(df.repartition(5, "a"), ["a", "b", "c"]))
        == scored_rows
    )


def test_isolation_forest_flagged_count_is_close_to_true_outlier_count(table):
    rng = np.random.default_rng(3)
    outliers = rng.uniform(8, 20, (90, 3)) * rng.choice([-1, 1], (90, 3))
    rows = [
        (line_no, *values)
        for line_no, values in enumerate(
            np.vstack([outliers, rng.normal(size=(2910, 3))]).tolist()
        )
    ]
    scored_df = flag_anomalies(
        table("line_no long, a double, b double, c double", rows), ["a", "b", "c"]
    )
    flagged_ids = {row.line_no for row in scored_df.filter("is_outlier").collect()}
    assert len(flagged_ids & set(range(90))) > 80 and len(flagged_ids) < 100


@pytest.mark.parametrize(
    "rows",
    [[], [(1, 2.0)], [(1, None), (2, None)], [(line_no, 7.0) for line_no in range(50)]],
)
def test_isolation_forest_flags_no_outliers_in_empty_or_constant_input(table, rows):
    assert_rows(
        flag_anomalies(table("line_no long, a double", rows), ["a"]),
        [(*row, 0.5, False) for row in rows],
    )


def test_isolation_forest_scores_every_catalog_row(spark, feeds, duck):
    flags = [
        row.is_outlier
        for row in cleaning.isolation_forest_outliers(spark, feeds).collect()
    ]
    assert len(flags) == len(duck.sql("SELECT line_no FROM audio_catalog").fetchall())
    assert 0 < sum(flags) < 0.05 * len(flags)
