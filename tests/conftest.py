"""Shared test fixtures, including the Spark session and input feeds."""

from __future__ import annotations

import json
import os
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.types import StructType

from millrace.cli import main
from millrace.session import build_session, create_report_df
from millrace.storage.workspace import Workspace
from tests.odd_rows import write_feeds_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": 3,
        "spark.default.parallelism": 3,
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so run the tests in one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        # The suite runs thousands of tiny jobs, so compilation dominates the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": 5000,
    }
    # Use all cores and allow two attempts per task.
    session = build_session("local[*, 2]", config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory containing the sample feeds at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def feeds(sample_dir, tmp_path_factory) -> str:
    """Write the smallest sample feeds plus handwritten edge-case rows, and return their directory."""
    feeds_dir = tmp_path_factory.mktemp("feeds")
    write_feeds_with_edge_cases(sample_dir / "sf0.001", feeds_dir)
    return str(feeds_dir)


@pytest.fixture(scope="session")
def duck(feeds):
    """Yield a DuckDB connection with one view per feed."""
    connection = duckdb.connect()
    for path in Path(feeds).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    yield connection
    connection.close()


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a multi-partition DataFrame from a schema and tuples."""

    def create_df(schema: str, rows):
        columns = StructType.fromDDL(schema).names
        return create_report_df(
            spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
        ).repartition(3)

    return create_df


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides a session setting."""

    @contextmanager
    def override_conf(key: str, value):
        original_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.unset(key)
            if original_value is not None:
                spark.conf.set(key, original_value)

    return override_conf


@pytest.fixture
def inbox(tmp_path):
    """Return a helper that writes files to an input directory and returns its path."""

    def write_files(files: dict[str, str]) -> str:
        for name, content in files.items():
            (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "inbox" / name).write_text(content, encoding="utf-8")
        return str(tmp_path / "inbox")

    return write_files


@pytest.fixture
def command(spark, workspace, capsys):
    """Return a helper that runs the CLI against the workspace and returns its exit code and report."""

    def run_cli(*args: str):
        exit_code = main([*args, "--output", workspace.root], spark)
        return exit_code, json.loads(capsys.readouterr().out)

    return run_cli
