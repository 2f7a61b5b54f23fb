"""Tests that every query expressible in SQL matches DuckDB on the sample feeds plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.operators.segments import MIN_SEGMENT_ROWS_SETTING
from millrace.operators.series import Series
from millrace.queries import (
    epidemic,
    epidemic_sql,
    matching_sql,
    music,
    music_sql,
)
from millrace.sources.feeds import read_feed
from millrace.storage.scratch import materialize
from tests.compare import assert_matches_sql

QUERIES_WITH_SERIAL_IDS = [
    (music.load_artists, music_sql.ARTISTS),
    (music.load_tracks, matching_sql.TRACKS),
    (music.load_chart_entries, music_sql.CHART_ENTRIES),
    (music.load_track_tags, music_sql.TRACK_TAGS),
]
QUERIES_WITH_TIMINGS = [
    (epidemic.epi_load, epidemic_sql.EPIDEMIC_LOAD_COUNTS),
    (music.music_load, music_sql.MUSIC_LOAD_COUNTS),
]


def parametrize_queries(query_sql_pairs):
    return pytest.mark.parametrize(
        ("query", "sql"),
        query_sql_pairs,
        ids=[query.__name__ for query, _ in query_sql_pairs],
    )


@pytest.fixture(scope="module")
def result_of(request, spark, feeds):
    """Run the selected queries concurrently, because query planning dominates the runtime on small feeds."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "query" in test.fixturenames
    ]
    selected_queries = [test.callspec.params["query"] for test in tests]

    def run_query(query):
        return materialize(query(spark, feeds), "result")

    with ThreadPoolExecutor(6) as pool:
        futures = {query: pool.submit(run_query, query) for query in selected_queries}
    return lambda query: futures[query].result()


def test_segmenting_long_series_does_not_change_transformed_cases(
    spark, feeds, duck, configured
):
    with configured(MIN_SEGMENT_ROWS_SETTING, 2), configured(
        "spark.sql.shuffle.partitions", 30
    ):
        assert Series.measure(
            read_feed(spark, feeds, "case_reports"),
            ["country", "province"],
            ["line_no"],
        ).is_cut
        assert_matches_sql(
            epidemic.epi_transform(spark, feeds), duck, epidemic_sql.TRANSFORMED_CASES
        )


@parametrize_queries(QUERIES_WITH_SERIAL_IDS)
def test_stored_table_matches_sql_and_has_unique_ids(result_of, duck, query, sql):
    stored_df = result_of(query)
    ids = [row[0] for row in stored_df.select(stored_df.columns[0]).collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    assert_matches_sql(stored_df.drop(stored_df.columns[0]), duck, sql)


@parametrize_queries(QUERIES_WITH_TIMINGS)
def test_load_report_matches_sql(result_of, duck, query, sql):
    report_df = result_of(query)
    assert all(row.seconds > 0 for row in report_df.collect())
    assert_matches_sql(report_df.drop("seconds"), duck, sql)


def test_table_info_reports_declared_columns_and_missing_table(
    spark, feeds, duck, workspace
):
    column_info = {
        (row.table_name, row.position): tuple(row)[2:]
        for row in music.table_info(spark, feeds, workspace.root).collect()
    }
    artist_count = len(duck.sql(music_sql.ARTISTS).fetchall())
    assert len(column_info) == 3 + 14 + 4 + 1
    assert column_info["tracks", 0] == (None, None, None, False, None)
    assert column_info["artists", 1] == (
        "artist_id",
        "bigint",
        False,
        True,
        artist_count,
    )
    assert column_info["artists", 3] == (
        "name_clean",
        "string",
        True,
        True,
        artist_count,
    )
    assert column_info["chart_entries", 6][:3] == ("chart_rank", "smallint", False)
    assert column_info["chart_entries", 12][:3] == (
        "longevity_score",
        "decimal(8,4)",
        True,
    )
    assert workspace.read_report("music_tables") == {
        "ready": False,
        "missing_tables": ["tracks"],
    }
