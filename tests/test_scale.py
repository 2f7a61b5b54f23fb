"""Scalability tests covering physical plans, data skew and task retries."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from millrace.operators.components import contract_edges
from millrace.operators.features import engineer_features
from millrace.operators.fill import interpolate_linear
from millrace.operators.joins import join_lookup
from millrace.operators.keys import add_surrogate_key
from millrace.operators.segments import MIN_SEGMENT_ROWS_SETTING, Segments
from millrace.plans.epidemic.tables import build_cases
from millrace.plans.loading import load_table
from millrace.plans.steps import Steps
from millrace.queries import cleaning, epidemic, music, quality
from millrace.storage import scratch
from tests.compare import assert_rows

# Physical operators that compare all pairs of rows or run a window over a single partition.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|Window.*\n.*Sort.*\n.*Exchange SinglePartition"


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def reports(spark):
    """Skewed reports over 900 days: one country has a third of the rows, and 90% of the counts are null."""
    return spark.range(2700, numPartitions=4).selectExpr(
        "id AS line_no",
        "IF(id % 3 = 0, 'HOT', string(id % 300)) AS country",
        "date_add(DATE '2020-01-01', int(id / 3)) AS report_date",
        "IF(id % 10 = 0, id, NULL) AS confirmed",
    )


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.interpolate_whole_table,
        cleaning.forward_fill_dates,
        epidemic.country_daily_totals,
        music.chart_history_audit,
    ],
)
def test_plan_has_no_cross_join_or_single_partition_window(
    spark, feeds, plan_of, query
):
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan_of(query(spark, feeds)))


def test_pattern_detects_unscalable_plans(reports, plan_of):
    assert re.search(
        UNSCALABLE_PLAN_PATTERN,
        plan_of(reports.selectExpr("row_number() OVER (ORDER BY report_date)")),
    )
    assert re.search(UNSCALABLE_PLAN_PATTERN, plan_of(reports.crossJoin(reports)))
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, plan_of(add_surrogate_key(reports, "id"))
    )


def test_foreign_key_check_scans_only_key_columns(spark, feeds, plan_of):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", plan_of(quality.check_foreign_keys(spark, feeds))
    )
    scanned_columns = {
        column.partition("#")[0] for scan in scans for column in scan.split(",")
    }
    assert scanned_columns == {
        "country",
        "country_code",
        "country_name",
        "iso_code",
        "report_date",
    }


def test_all_trends_share_one_shuffle(reports, plan_of):
    assert plan_of(engineer_features(reports)).count("Exchange") == 1


def test_skewed_series_is_split_across_partitions(reports, configured):
    with configured(MIN_SEGMENT_ROWS_SETTING, 5), configured(
        "spark.sql.shuffle.partitions", 12
    ):
        stats_df = (
            engineer_features(reports)
            .groupBy(F.spark_partition_id())
            .agg(F.count("new_cases"), F.max("new_cases"))
        )
        partition_sizes = [row_count for _, row_count, _ in stats_df.collect()]
    assert sum(partition_sizes) == 2700 and max(partition_sizes) < 2700 / 6


def test_hot_key_is_split_across_partitions_when_lookup_cannot_be_broadcast(
    reports, table, configured
):
    lookup_df = table(
        "country string, name string",
        [("HOT", "Hotland"), ("1", "Oneland"), ("unused", "Nowhere")],
    )
    with (
        configured("spark.sql.autoBroadcastJoinThreshold", -1),
        configured("spark.sql.adaptive.enabled", False),
        configured("spark.sql.shuffle.partitions", 12),
    ):
        joined_df = join_lookup(reports, lookup_df, ["country"])
        rows = joined_df.select(
            "line_no", "name", F.spark_partition_id().alias("task")
        ).collect()
    assert joined_df.columns == [
        "country",
        "line_no",
        "report_date",
        "confirmed",
        "name",
    ]
    assert Counter(row.name for row in rows) == {
        "Hotland": 900,
        "Oneland": 9,
        None: 1791,
    }
    assert max(Counter(row.task for row in rows).values()) < 2700 / 6


def test_edges_of_high_degree_node_are_split_across_partitions(spark, configured):
    star_edges_df = spark.range(1, 2401).selectExpr(
        "IF(id % 2 = 0, 0, id) AS a", "IF(id % 2 = 0, id, 0) AS b"
    )
    nodes_df = spark.range(2401).selectExpr(
        "id AS node", "id AS host", "IF(id = 0, 2400, 1) AS degree"
    )
    with (
        configured("spark.sql.autoBroadcastJoinThreshold", -1),
        configured("spark.sql.adaptive.enabled", False),
        configured("spark.sql.shuffle.partitions", 12),
    ):
        partition_ids = (
            contract_edges(star_edges_df, scratch.materialize(nodes_df, "hosts"))
            .select(F.spark_partition_id())
            .collect()
        )
    assert (
        len(partition_ids) == 2400 and max(Counter(partition_ids).values()) < 2400 / 5
    )


def test_transform_measures_short_series_once_without_calling_count(
    reports, monkeypatch
):
    measure_calls = []

    def spy_measure(*args, original=Segments.measure):
        measure_calls.append(args)
        return original(*args)

    monkeypatch.setattr(Segments, "measure", spy_measure)
    monkeypatch.delattr(type(reports), "count")
    _, steps = Steps().run(reports)
    assert (
        len(measure_calls) == 1
        and [(step.status, step.rows_in) for step in steps] == [("success", 2700)] * 3
    )


def test_interpolation_scans_once_and_reuses_exchange(spark, feeds, plan_of):
    filled_df = cleaning.interpolate_whole_table(spark, feeds)
    filled_df.collect()
    final_plan = plan_of(filled_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == final_plan.count("ReusedExchange") == 1


def test_tag_popularity_deduplicates_lookups_only_once(spark, feeds):
    assert not any(
        "track_lookups" in file
        for file in music.tag_popularity(spark, feeds).inputFiles()
    )


def test_task_retries_do_not_change_loaded_rows_or_counts(reports, workspace):
    source_df = reports.withColumnRenamed("country", "iso_code")
    result = load_table(
        build_cases(fail_first_task_attempt(source_df.union(source_df).coalesce(2))),
        workspace,
    )
    assert [
        result.report[f"rows_{metric}"] for metric in ("read", "duplicate", "loaded")
    ] == [5400, 2700, 2700]
    assert result.rows.select("id").distinct().count() == 2700


def test_segment_boundaries_are_stable_across_task_retries(reports, configured):
    with configured(MIN_SEGMENT_ROWS_SETTING, 5):
        filled_df = interpolate_linear(
            fail_first_task_attempt(reports.select("line_no", "confirmed").coalesce(2)),
            ["confirmed"],
        )
    assert_rows(
        filled_df, [(line_no, float(min(line_no, 2690))) for line_no in range(2700)]
    )


def test_cluster_requires_configured_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(fake_spark)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///scratch"
    assert scratch.get_checkpoint_dir(fake_spark) == "hdfs:///scratch"
