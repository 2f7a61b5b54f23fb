"""Tests that larger inputs use more partitions rather than larger ones, without changing the results."""

import re

import pytest
from pyspark.sql import functions as F

from millrace.operators.charts import clean_chart, clean_tracks
from millrace.operators.cleaning import clean
from millrace.operators.joins import join_lookup
from millrace.operators.segments import MIN_SEGMENT_ROWS_SETTING
from millrace.operators.series import Series
from millrace.operators.validation import build_validation_report
from millrace.plans.steps import Steps
from millrace.session import ROWS_PER_TASK_SETTING
from millrace.streaming.cases import CaseTrends
from tests.compare import assert_rows, collect_sorted_rows


@pytest.fixture
def reports(spark):
    """Ten days of reports for each of 240 areas."""
    return spark.range(2400, numPartitions=3).selectExpr(
        "id AS line_no",
        "concat('area ', id % 240) AS country",
        "string(NULL) AS province",
        "date_add(DATE '2020-01-27', int(id / 240)) AS report_date",
        "IF(id % 7 = 0, NULL, id) AS confirmed",
    )


@pytest.fixture
def listings(spark):
    """Five weeks of chart entries for each of 240 tracks, with every entry appearing twice."""
    return spark.range(2400, numPartitions=3).selectExpr(
        "id AS line_no",
        "string(date_add(DATE '2020-01-04', 7 * int(id % 1200 / 240))) AS chart_date",
        "int(id % 240) AS chart_rank",
        "concat('song ', id % 240) AS title",
        "concat('band ', id % 8) AS artist",
    )


def get_max_group_size(df, group_key) -> int:
    return df.groupBy(group_key).count().agg(F.max("count")).first()[0]


def test_trend_merge_limits_partition_size(reports, workspace, configured):
    job = CaseTrends(workspace)
    batch_df = job.changes(reports.union(reports))
    expected = collect_sorted_rows(job.merge(batch_df, 0))
    with configured(ROWS_PER_TASK_SETTING, 200), configured(
        "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        merged_df = job.merge(batch_df, 0)
    assert_rows(merged_df, expected)
    assert (
        len(expected) == 2400
        and get_max_group_size(merged_df, F.spark_partition_id()) < 400
    )


@pytest.mark.parametrize("long_series_rows", [0, 800])
def test_clean_limits_partition_size(reports, configured, long_series_rows):
    reports = reports.withColumn(
        "country", F.expr(f"IF(line_no < {long_series_rows}, 'long', country)")
    )
    expected = collect_sorted_rows(clean(reports, ["country"], "report_date").rows)
    with configured(ROWS_PER_TASK_SETTING, 100), configured(
        MIN_SEGMENT_ROWS_SETTING, 50
    ):
        result = clean(reports, ["country"], "report_date")
    assert_rows(result.rows, expected)
    assert result.series.is_cut == bool(long_series_rows)
    assert get_max_group_size(result.rows, F.input_file_name()) < 500


def test_feature_engineering_after_cleaning_limits_partition_size(reports, configured):
    step_names = ["cleaner", "feature_engineer"]
    expected = collect_sorted_rows(Steps().run(reports, step_names)[0])
    with configured(ROWS_PER_TASK_SETTING, 200):
        features_df, _ = Steps().run(reports, step_names)
    assert_rows(features_df, expected)
    assert max(features_df.rdd.glom().map(len).collect()) < 400


def test_clean_chart_limits_partition_size_and_colocates_rows_by_track(
    listings, configured
):
    expected = collect_sorted_rows(clean_chart(listings))
    with configured(ROWS_PER_TASK_SETTING, 200), configured(
        "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        cleaned_df = clean_chart(listings)
    assert_rows(cleaned_df, expected)
    partitions = cleaned_df.rdd.map(lambda row: row.title).glom().collect()
    assert (
        len(expected) == 1200
        and max(map(len, partitions)) < 200
        and sum(len(set(titles)) for titles in partitions) == 240
    )


@pytest.mark.parametrize("hot_rows", [0, 800])
def test_join_lookup_limits_partition_size(listings, configured, hot_rows):
    listings = listings.withColumn(
        "title", F.expr(f"IF(line_no < {hot_rows}, 'song 0', title)")
    )
    lookup_df = listings.selectExpr("title", "upper(title) AS found").distinct()
    with configured(ROWS_PER_TASK_SETTING, 200), configured(
        "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        partitions = join_lookup(listings, lookup_df, ["title"]).rdd.glom().collect()
    assert sorted(
        row.line_no
        for rows in partitions
        for row in rows
        if row.found == row.title.upper()
    ) == list(range(2400))
    assert max(map(len, partitions)) < 600


def test_counts_duplicate_reports_without_one_group_per_report(reports, monkeypatch):
    agg_inputs = []

    def spy_agg(df, *exprs, original=type(reports).agg):
        agg_inputs.append(df)
        return original(df, *exprs)

    monkeypatch.setattr(type(reports), "agg", spy_agg)
    issues = dict(
        build_validation_report(reports.union(reports.filter("line_no < 7"))).collect()
    )
    assert issues["uniqueness"] == 7 and agg_inputs[-1].count() <= 2 * 240


def test_uniqueness_check_distinguishes_all_dates_in_raw_reports(spark):
    date_expr = "date_add(DATE '1969-09-01', int(id))"
    daily_df = spark.range(300).selectExpr(
        "'A' AS country",
        "string(NULL) AS province",
        f"string({date_expr}) AS report_date",
    )
    edge_cases = [
        ("A", None, None),
        ("A", None, "soon"),
        (None, "A", None),
        ("A", None, "1/4/20"),
        ("A", None, "2020-01-04"),
    ]
    raw_df = daily_df.union(daily_df).union(
        spark.createDataFrame(
            edge_cases, "country string, province string, report_date string"
        )
    )
    _, (step,) = Steps().run(
        raw_df.withColumn("line_no", F.monotonically_increasing_id()), ["validator"]
    )
    assert step.details["issues"]["uniqueness"] == 302


def test_series_exceeding_rows_per_task_is_segmented_even_without_skew(
    reports, configured
):
    reports = reports.withColumn("country", F.expr("string(line_no % 15)"))
    with configured(ROWS_PER_TASK_SETTING, 40), configured(MIN_SEGMENT_ROWS_SETTING, 5):
        series = Series.measure(reports, ["country"], ["line_no"])
    numbered_df = series.running_total(reports, F.lit(1), "place").select(
        "line_no", "place"
    )
    assert_rows(numbered_df, [(line_no, line_no // 15 + 1) for line_no in range(2400)])
    assert (
        get_max_group_size(series.arrange(reports), F.spark_partition_id()) < 2400 / 15
    )


def test_clean_tracks_limits_partition_size(listings, configured):
    lookups_df = listings.selectExpr(
        "line_no", "title", "artist", "line_no % 1200 AS play_count", "7L AS listeners"
    )
    with configured(ROWS_PER_TASK_SETTING, 200), configured(
        "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        partitions = (
            clean_tracks(lookups_df).rdd.map(lambda row: row.line_no).glom().collect()
        )
    assert (
        sorted(line_no for partition in partitions for line_no in partition)
        == list(range(1200))
        and max(map(len, partitions)) < 200
    )


def test_long_series_deduplication_limits_partition_size(
    reports, configured, monkeypatch
):
    duplicates_df = reports.selectExpr(
        "line_no + 2400", "country", "province", "DATE '2020-01-27'", "1L"
    )
    long_series_df = reports.union(duplicates_df).withColumn("country", F.lit("long"))
    expected = collect_sorted_rows(Steps().run(long_series_df, ["cleaner"])[0])
    arrange_inputs = []

    def spy_arrange(series, df, original=Series.arrange):
        arrange_inputs.append(df)
        return original(series, df)

    monkeypatch.setattr(Series, "arrange", spy_arrange)
    with configured(ROWS_PER_TASK_SETTING, 200), configured(
        MIN_SEGMENT_ROWS_SETTING, 50
    ):
        with configured("spark.sql.autoBroadcastJoinThreshold", -1):
            cleaned_df, (step,) = Steps().run(long_series_df, ["cleaner"])
    assert_rows(cleaned_df, expected)
    assert (step.rows_out, step.details["repeats_removed"]) == (2067, 2733)
    assert max(arrange_inputs[0].rdd.glom().map(len).collect()) < 400
