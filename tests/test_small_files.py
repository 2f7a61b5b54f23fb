"""Tests for partitioned CSV output that tasks write directly to the partition directories."""

from datetime import date
from pathlib import Path

from millrace.storage.datasets import Dataset
from tests.compare import assert_rows
from tests.test_scale import fail_first_task_attempt

SCHEMA = "file_id bigint, `a, b` string, day date, amount double"
TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "Aña",
    "#1",
]
ROWS = [
    (file_id, text, date(2021, 1, 2) if i % 2 else None, 1e10 / i if i else None)
    for file_id in (-1, 7, 2**40, None)
    for i, text in enumerate(TEXTS)
]


def read_lines_by_partition(dataset: Dataset) -> dict[str, list[bytes]]:
    return {
        file.parent.name: sorted(file.read_bytes().split(b"\n"))
        for file in Path(dataset.path).glob("*/*.csv")
    }


def test_direct_write_matches_spark_writer_without_commit_rename(
    spark, table, tmp_path
):
    df = table(SCHEMA, ROWS).repartition(2, "file_id")
    direct_dataset, spark_dataset = (
        Dataset(spark, str(tmp_path / "with space"), name)
        for name in ("placed", "moved")
    )
    assert direct_dataset.write(df, "csv", partition_by=["file_id"]).rows == len(ROWS)
    spark_dataset.write(
        df.withColumn("file_id", df.file_id.cast("string")),
        "csv",
        partition_by=["file_id"],
    )
    assert read_lines_by_partition(direct_dataset) == read_lines_by_partition(
        spark_dataset
    )
    assert {file.name for file in Path(direct_dataset.path).glob("*/*")} <= {
        "part-00000-000.csv",
        "part-00001-000.csv",
    }
    assert_rows(direct_dataset.read(), ROWS)


def test_overwrite_replaces_all_partitions_and_retries_are_idempotent(
    spark, table, tmp_path
):
    dataset = Dataset(spark, str(tmp_path), "rows")
    for rows in (ROWS, ROWS[:3], []):
        result = dataset.write(
            fail_first_task_attempt(table(SCHEMA, rows)),
            "csv",
            partition_by=["file_id"],
        )
        assert result.rows == len(rows)
        assert_rows(dataset.read(), rows)
