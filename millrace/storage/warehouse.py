"""Parquet tables defined by table specs, in a single Spark catalog database."""

from __future__ import annotations

import hashlib
import json
import threading
import time
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import quoted, quote_identifiers
from millrace.session import create_report_df
from millrace.storage import paths
from millrace.storage.schema import DATE, TableSpec
from millrace.storage.scratch import (
    materialize,
    materialize_with_month_filter,
    scratch_scope,
)
from millrace.storage.summary import ObservedMetrics, WriteSummary

WRITE_MODES = ("append", "append_new", "replace", "fail")

# File-based tables do not preserve NOT NULL, so the non-nullable columns are stored in a table property.
_REQUIRED_PROPERTY = "millrace.required"
# The current database is shared by all threads in a session.
_CURRENT_DATABASE_LOCK = threading.Lock()


class Warehouse:
    """Manages the catalog tables stored under one folder.

    Operations that are invalid for a table's current state return a 'failed' summary and make no changes.
    Concurrent writes to the same table are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = paths.qualify_path(spark, folder)
        self.database = (
            database
            or "millrace_" + hashlib.sha256(self.folder.encode()).hexdigest()[:16]
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION :folder",
            {"folder": self.folder},
        )

    def identifier(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quoted(self.database)}.{quoted(table)}"

    def location(self, table: str) -> str:
        """Return the table's storage location."""
        return paths.join(self.folder, table.lower())

    def table_exists(self, table: str) -> bool:
        """Return whether the table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.identifier(table))

    def missing_tables(self, tables: Iterable[str]) -> list[str]:
        """Return the expected tables that do not exist. An empty list means the warehouse is ready."""
        return [table for table in tables if not self.table_exists(table)]

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.spark.table(self.identifier(table))

    def create_table(self, spec: TableSpec, if_exists: str = "skip") -> WriteSummary:
        """Create a table from its spec. If it exists, keep it ('skip'), recreate it ('drop') or raise ('error').

        Files left in the table's folder by a previous session are registered as an external table, so tables
        outlive an in-memory catalog.
        """
        if if_exists not in ("skip", "drop", "error"):
            raise ValueError(
                f"if_exists must be 'skip', 'drop' or 'error', not {if_exists!r}"
            )
        start_time = time.perf_counter()
        self.adopt([spec])
        if self.table_exists(spec.name):
            if if_exists == "skip":
                return WriteSummary("skipped")
            if if_exists == "error":
                raise ValueError(f"Table {spec.name} already exists")
            self.drop_table(spec.name)
        self._declare(spec)
        return WriteSummary.success(start_time)

    def adopt(self, specs: Iterable[TableSpec]) -> None:
        """Register any of the given tables that a previous session stored here but are missing from the catalog."""
        for spec in specs:
            if paths.exists(
                self.spark, self.location(spec.name)
            ) and not self.table_exists(spec.name):
                self._declare(spec)

    def write_table(
        self, df: DataFrame, spec: TableSpec, mode: str = "append"
    ) -> WriteSummary:
        """Write `df` to an existing table, casting to its schema and generating IDs if it has a serial column.

        append: insert all rows.
        append_new: insert only rows whose key is not already in the table, making the write idempotent.
        replace: stage the new rows, then overwrite the table. Empty input leaves the table unchanged.
        fail: create the table first, and return a 'failed' summary if it already exists.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        if mode == "append_new" and not spec.key:
            raise ValueError(f"Table {spec.name} declares no key to tell new rows by")
        start_time = time.perf_counter()
        if mode == "fail":
            if self.create_table(spec).status == "skipped":
                return WriteSummary.refused(f"Table {spec.name} already exists")
        elif not self.table_exists(spec.name):
            return WriteSummary.refused(f"Table {spec.name} does not exist")

        if not self.read(spec.name).inputFiles():
            return WriteSummary.success(start_time, self._insert(df, spec))
        with scratch_scope(self.spark):
            if mode == "replace":
                staged_df = materialize(df, spec.name)
                row_count = (
                    0
                    if staged_df.isEmpty()
                    else self._insert(staged_df, spec, overwrite=True)
                )
            else:
                insert_df = (
                    self._with_new_keys(df, spec) if mode == "append_new" else df
                )
                row_count = self._insert(insert_df, spec, self._last_serial(spec))
        return WriteSummary.success(start_time, row_count)

    def replace_partition(
        self, df: DataFrame, spec: TableSpec, partition_value: int
    ) -> WriteSummary:
        """Overwrite one partition of a table that is partitioned by a single integer column."""
        start_time = time.perf_counter()
        (partition_column,) = spec.partition_by
        metrics = ObservedMetrics(
            df.selectExpr(
                *quote_identifiers(
                    name for name in spec.columns if name != partition_column
                )
            )
        )
        target = f"{self.identifier(spec.name)} PARTITION ({quoted(partition_column)} = {int(partition_value)})"
        self.spark.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=metrics.frame
        )
        return WriteSummary.success(start_time, metrics.read()["rows"])

    def truncate_table(self, table: str) -> WriteSummary:
        """Remove all rows and keep the table."""
        start_time = time.perf_counter()
        if not self.table_exists(table):
            return WriteSummary.refused(f"Table {table} does not exist")
        if self._is_managed(table):
            self.spark.sql(f"TRUNCATE TABLE {self.identifier(table)}")
        else:
            empty_df = self.spark.createDataFrame([], self.read(table).schema)
            empty_df.write.insertInto(self.identifier(table), overwrite=True)
        return WriteSummary.success(start_time)

    def drop_table(self, table: str, if_exists: bool = True) -> WriteSummary:
        """Drop a table and delete its data. An external table is truncated, but its folder remains."""
        start_time = time.perf_counter()
        if not self.table_exists(table):
            return (
                WriteSummary("skipped")
                if if_exists
                else WriteSummary.refused(f"Table {table} does not exist")
            )
        if not self._is_managed(table):
            self.truncate_table(table)
        self.spark.sql(f"DROP TABLE {self.identifier(table)}")
        return WriteSummary.success(start_time)

    def table_info(self, tables: Sequence[str]) -> DataFrame:
        """Return one row of catalog metadata per column of each table, with the table's row count.

        A table that does not exist gets a single row at position 0.
        """
        columns, count_dfs = [], []
        for table in tables:
            if not self.table_exists(table):
                columns.append(
                    {"table_name": table, "position": 0, "table_exists": False}
                )
                continue
            table_df, required_columns = self.read(table), self._required_columns(table)
            count_dfs.append(table_df.agg(F.lit(table), F.count("*")))
            columns += [
                {
                    "table_name": table,
                    "position": position,
                    "column_name": column.name,
                    "data_type": column.metadata.get(
                        "__CHAR_VARCHAR_TYPE_STRING", column.dataType.simpleString()
                    ),
                    "nullable": column.name not in required_columns,
                    "column_default": column.metadata.get("CURRENT_DEFAULT"),
                    "table_exists": True,
                }
                for position, column in enumerate(table_df.schema, start=1)
            ]
        row_counts = (
            dict(reduce(DataFrame.union, count_dfs).collect()) if count_dfs else {}
        )
        return create_report_df(
            self.spark,
            [
                {**column, "row_count": row_counts.get(column["table_name"])}
                for column in columns
            ],
            "table_name string, position int, column_name string, data_type string, nullable boolean, "
            "column_default string, table_exists boolean, row_count bigint",
        )

    def run_sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run SQL, resolving unqualified tables in this database. `:name` parameters are bound, never interpolated."""
        catalog = self.spark.catalog
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(quoted(self.database))
            try:
                return self.spark.sql(query, dict(parameters or {}))
            finally:
                catalog.setCurrentDatabase(previous_database)

    def _declare(self, spec: TableSpec) -> None:
        location = self.location(spec.name)
        location_exists = paths.exists(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE {self.identifier(spec.name)} ({spec.column_ddl()}) USING parquet "
            + "OPTIONS (partitionOverwriteMode 'static') "
            + (
                f"PARTITIONED BY ({', '.join(quote_identifiers(spec.partition_by))}) "
                if spec.partition_by
                else ""
            )
            + ("LOCATION :location " if location_exists else "")
            + f"TBLPROPERTIES ('{_REQUIRED_PROPERTY}' = :required)",
            {"location": location, "required": json.dumps(spec.required)},
        )
        if location_exists and spec.partition_by:
            self.spark.catalog.recoverPartitions(self.identifier(spec.name))

    def _with_new_keys(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Return rows whose key is not in the table. If the key includes a date, scan only the months in `df`."""
        existing_keys_df = self.read(spec.name).select(*quote_identifiers(spec.key))
        date_column = next(
            (name for name in spec.key if spec.columns[name] == DATE), None
        )
        if date_column:
            staged_df, month_filter = materialize_with_month_filter(
                df, spec.name, date_column
            )
            existing_keys_df = existing_keys_df.filter(month_filter)
        else:
            staged_df = materialize(df, spec.name)
        return staged_df.join(existing_keys_df, list(spec.key), "left_anti")

    def _insert(
        self,
        df: DataFrame,
        spec: TableSpec,
        last_serial: int = 0,
        overwrite: bool = False,
    ) -> int:
        exprs = {name: spec.defaults.get(name, "NULL") for name in spec.columns}
        exprs |= {name: quoted(name) for name in df.columns}
        if spec.serial and spec.serial not in df.columns:
            exprs[spec.serial] = f"monotonically_increasing_id() + {last_serial + 1}"
        typed_df = df.selectExpr(
            *[
                f"CAST({exprs[name]} AS {dtype.simpleString()}) AS {quoted(name)}"
                for name, dtype in self._types(spec)
            ]
        )
        metrics = ObservedMetrics(typed_df)
        metrics.frame.write.insertInto(self.identifier(spec.name), overwrite)
        return metrics.read()["rows"]

    def _types(self, spec: TableSpec) -> list[tuple]:
        """Return the target table's (name, type) pairs for casting. Raise if its column names differ from the spec."""
        schema = self.read(spec.name).schema
        if set(schema.names) != set(spec.columns):
            raise ValueError(
                f"Table {spec.name} has columns {schema.names}, but {list(spec.columns)} are declared"
            )
        return [(column.name, column.dataType) for column in schema]

    def _last_serial(self, spec: TableSpec) -> int:
        return (
            (self.read(spec.name).agg(F.max(quoted(spec.serial))).first()[0] or 0)
            if spec.serial
            else 0
        )

    def _is_managed(self, table: str) -> bool:
        return (
            self.spark.catalog.getTable(self.identifier(table)).tableType == "MANAGED"
        )

    def _required_columns(self, table: str) -> list[str]:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier(table)}").collect()
        )
        return json.loads(properties.get(_REQUIRED_PROPERTY, "[]"))
