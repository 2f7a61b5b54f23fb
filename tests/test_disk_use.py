"""Tests that the music job's shuffle and disk usage optimisations do not change its results."""

import gzip

import pytest
from pyspark.sql import functions as F
from millrace.operators.dedupe import dedupe_by_key
from millrace.session import ROWS_PER_TASK_SETTING
from millrace.storage.scratch import materialize
from tests.compare import assert_rows, collect_sorted_rows

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def songs(spark):
    """Materialize 6,000 rows. The last ten duplicate the first ten titles; two titles and one row ID are null."""
    df = spark.range(6000, numPartitions=3).selectExpr(
        "nullif(id, 30) AS line_no",
        "IF(id IN (20, 21), NULL, sha2(string(id % 5990), 512)) AS title",
        "sha2(string(-id), 256) AS note",
    )
    return materialize(df, "songs")


@pytest.fixture
def grouped_by_title(songs, monkeypatch):
    """Spy on groupBy and record every DataFrame that is grouped by title."""
    captured_dfs = []

    def group_by_spy(df, *keys, original=type(songs).groupBy):
        if "title" in df.select(*keys).columns:
            captured_dfs.append(df)
        return original(df, *keys)

    monkeypatch.setattr(type(songs), "groupBy", group_by_spy)
    return captured_dfs


def test_dedupe_shuffles_only_rows_with_duplicate_keys(
    songs, grouped_by_title, configured
):
    options = {"copies": "copies", "supplied_by": {"note": F.expr("line_no % 3 = 0")}}
    with configured(BROADCAST_THRESHOLD_SETTING, 20_000):
        deduped_df = dedupe_by_key(songs, ["title"], mostly_unique=True, **options)
    assert [df.count() for df in grouped_by_title] == [
        22
    ] and deduped_df.count() == 5989
    assert_rows(
        deduped_df, collect_sorted_rows(dedupe_by_key(songs, ["title"], **options))
    )


def test_dedupe_uses_small_partitions_when_duplicate_keys_exceed_broadcast_threshold(
    songs, configured
):
    duplicated_df = songs.union(songs)
    with configured(BROADCAST_THRESHOLD_SETTING, 20_000), configured(
        ROWS_PER_TASK_SETTING, 1000
    ):
        deduped_df = dedupe_by_key(
            duplicated_df, ["title"], copies="copies", mostly_unique=True
        )
    assert_rows(
        deduped_df,
        collect_sorted_rows(dedupe_by_key(duplicated_df, ["title"], copies="copies")),
    )
    assert max(deduped_df.rdd.glom().map(len).collect()) < 1000


def test_dedupe_preserves_distinct_keys_on_hash_collision(
    songs, configured, monkeypatch
):
    expected = collect_sorted_rows(dedupe_by_key(songs, ["title"]))
    monkeypatch.setattr(F, "xxhash64", lambda *keys: F.hash(*keys) % 50)
    with configured(BROADCAST_THRESHOLD_SETTING, 20_000):
        assert_rows(dedupe_by_key(songs, ["title"], mostly_unique=True), expected)
