"""Tests for datasets, warehouse tables, batch tables, databases and scratch storage."""

import random
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, VarcharType
from millrace.session import run_concurrently
from millrace.sources.files import read_csv, read_json
from millrace.storage import paths
from millrace.storage.datasets import Dataset, MissingInput, write_csv, write_json
from millrace.storage.schema import BIGINT, INT, TableSpec
from millrace.storage.scratch import materialize, scratch_scope, get_checkpoint_dir
from millrace.storage.summary import ObservedMetrics
from millrace.storage.warehouse import Warehouse
from tests.compare import assert_rows

STOCK_SPEC = TableSpec(
    "stock",
    {"id": BIGINT, "code": VarcharType(3), "price": DecimalType(5, 2), "units": INT},
    key=("code",),
    serial="id",
    defaults={"units": "1"},
)


@pytest.fixture
def prices(table):
    return lambda *rows: table(
        "code string, price decimal(5,2)",
        [(code, price and Decimal(price)) for code, price in rows],
    )


@pytest.mark.parametrize(
    ("file_format", "sep"), [("csv", ";"), ("csv", "\t"), ("json", ",")]
)
def test_text_formats_round_trip_exactly(spark, table, tmp_path, file_format, sep):
    rng = random.Random(11)
    tokens = [
        '"',
        ";",
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "a",
        "#",
        "\0",
        chr(0xFEFF),
        "é",
        "NULL",
        "'",
    ]

    def random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randint(0, 4)))
        )

    fixed_values = (
        0.1 + 0.2,
        date(2020, 2, 29),
        datetime(2021, 3, 14, 2, 30, 0, 1),
        None,
    )
    rows = [
        (random_text(), 2**63 - 1 - i, *fixed_values, random_text())
        for i in range(3000)
    ]
    df = table(
        "`a.b` string, n long, x double, day date, moment timestamp_ntz, nothing int, last string",
        rows,
    )
    dataset = Dataset(spark, str(tmp_path), "export")
    assert dataset.write(df, file_format, sep).rows == len(rows)
    assert dataset.read().dtypes == df.dtypes
    assert_rows(dataset.read(), rows)


def test_exported_files_are_compatible_with_generic_readers(spark, table, tmp_path):
    rows = [(1, "a;b"), (2, 'a "b"\nc')]
    df = table("line_no long, text string", rows)
    assert (
        write_csv(df, str(tmp_path), "as_csv", sep=";").rows
        == write_json(df, str(tmp_path), "as_json").rows
        == 2
    )
    assert_rows(read_csv(spark, f"{tmp_path}/as_csv", sep=";"), rows)
    assert_rows(read_json(spark, f"{tmp_path}/as_json"), rows)


def test_dataset_overwrites_only_its_own_output(spark, table, tmp_path):
    dataset = Dataset(spark, str(tmp_path), "export")
    with pytest.raises(MissingInput, match="'export' is missing"):
        dataset.read()
    dataset.write(table("n int", [(1,), (2,)]), "csv")
    dataset.write(table("n int", [(3,)]), "json")
    assert_rows(dataset.read(), [(3,)])

    (tmp_path / "precious").mkdir()
    (tmp_path / "precious" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Dataset(spark, str(tmp_path), "precious").write(table("n int", [(1,)]))
    assert (tmp_path / "precious" / "notes.txt").read_text() == "keep"
    with pytest.raises(ValueError, match="not a dataset name"):
        Dataset(spark, str(tmp_path), "..")


def test_append_new_preserves_existing_rows_and_ids(workspace, prices):
    warehouse = workspace.warehouse
    assert warehouse.write_table(prices(("a", "1.5")), STOCK_SPEC, "fail").rows == 1
    (original_row,) = warehouse.read("stock").collect()
    incoming_df = prices(("a", "9"), ("b", None), ("c", "3"))
    assert [
        warehouse.write_table(incoming_df, STOCK_SPEC, "append_new").rows
        for _ in range(2)
    ] == [2, 0]
    rows = warehouse.read("stock").collect()
    assert (
        original_row in rows
        and len({row.id for row in rows}) == 3
        and {row.units for row in rows} == {1}
    )


def test_failed_replace_preserves_existing_rows(workspace, prices):
    warehouse = workspace.warehouse
    warehouse.write_table(prices(("a", "1")), STOCK_SPEC, "fail")
    with pytest.raises(PySparkException, match="bad row"):
        warehouse.write_table(
            prices(("b", "2")).filter(F.raise_error("bad row").isNull()),
            STOCK_SPEC,
            "replace",
        )
    warehouse.write_table(
        warehouse.read("stock").withColumn("units", F.lit(5)), STOCK_SPEC, "replace"
    )
    assert_rows(warehouse.read("stock").select("code", "units"), [("a", 5)])


def test_existing_tables_are_registered_in_new_catalog(spark, workspace, prices):
    workspace.warehouse.write_table(prices(("a", "1")), STOCK_SPEC, "fail")
    new_warehouse = Warehouse(
        spark, workspace.path("tables"), database="a_later_session"
    )
    assert new_warehouse.missing_tables(["stock"]) == ["stock"]
    assert new_warehouse.create_table(STOCK_SPEC).status == "skipped"
    assert_rows(
        new_warehouse.table_info(["stock"]).select(
            "column_name", "data_type", "nullable", "column_default", "row_count"
        ),
        [("id", "bigint", False, None, 1), ("code", "varchar(3)", False, None, 1)]
        + [("price", "decimal(5,2)", True, None, 1), ("units", "int", True, "1", 1)],
    )
    with pytest.raises(ValueError, match="already exists"):
        new_warehouse.create_table(STOCK_SPEC, if_exists="error")
    assert new_warehouse.create_table(STOCK_SPEC, if_exists="drop").status == "success"
    assert new_warehouse.read("stock").isEmpty()


def test_bound_parameters_prevent_sql_injection(spark, workspace, prices):
    workspace.warehouse.write_table(prices(("a", "1"), ("b", "2")), STOCK_SPEC, "fail")
    sql = "SELECT code FROM stock WHERE code = :code"
    assert_rows(workspace.warehouse.run_sql(sql, {"code": "a"}), [("a",)])
    # Simulate a SQL injection attempt.
    assert workspace.warehouse.run_sql(sql, {"code": "a' OR '1' = '1"}).isEmpty()
    assert spark.catalog.currentDatabase() == "default"


def test_concurrent_sql_queries_are_isolated_per_warehouse(spark, tmp_path, prices):
    warehouses = {code: Warehouse(spark, str(tmp_path / code)) for code in "ab"}
    for code, warehouse in warehouses.items():
        warehouse.write_table(prices((code, "1")), STOCK_SPEC, "fail")
    results = run_concurrently(
        spark,
        *[
            partial(warehouses[code].run_sql, "SELECT code FROM stock")
            for code in "ab" * 8
        ],
    )
    assert "".join(df.first().code for df in results) == "ab" * 8
    assert spark.catalog.currentDatabase() == "default"


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, table):
    with scratch_scope(spark):
        file = materialize(table("n int", [(1,)]), "numbers").inputFiles()[0]
        assert paths.qualify_path(spark, file).startswith(
            paths.qualify_path(spark, get_checkpoint_dir(spark))
        )
    assert not paths.exists(spark, file) and paths.exists(
        spark, get_checkpoint_dir(spark)
    )


@pytest.mark.parametrize("numbers", [[], [4, 5]])
def test_observed_metrics_are_correct_when_scan_is_optimized_away(table, numbers):
    metrics = ObservedMetrics(table("n int", zip(numbers)), total=F.sum("n"))
    metrics.frame.filter(F.lit(False)).collect()
    assert metrics.read() == {"rows": len(numbers), "total": sum(numbers)}
