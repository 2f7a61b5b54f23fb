"""CSV, JSON, XML and Parquet readers that assign row IDs in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.names import ROW_ID, quote_identifiers
from millrace.operators.columns import null_non_finite
from millrace.operators.joins import join_lookup
from millrace.operators.keys import add_surrogate_key
from millrace.sources.formats import (
    POSITION_COLUMNS,
    ROW_BITS,
    scan_csv,
    scan_json,
    scan_parquet,
    scan_xml,
    add_position_columns,
)
from millrace.storage import paths
from millrace.storage.datasets import Dataset, MissingInput
from millrace.storage.scratch import materialize

Schema = StructType | str | None

_SCANNERS = {
    "parquet": scan_parquet,
    "csv": scan_csv,
    "json": scan_json,
    "xml": scan_xml,
}
SUFFIXES = tuple(_SCANNERS)


def read_csv(
    spark: SparkSession, path: str, schema: Schema = None, **options
) -> DataFrame:
    """Read CSV with a header. Extra fields or unclosed quotes raise an error unless a Spark `mode` is given.

    If no value contains line breaks, pass `multiLine=False` or disable `spark.millrace.csv.lineBreaksInValues` so that
    large files can be split and read in parallel.
    """
    return _read(spark, "csv", path, schema, options)


def read_json(
    spark: SparkSession, path: str, schema: Schema = None, **options
) -> DataFrame:
    """Read JSON array or JSON Lines files. A folder may contain both."""
    return _read(spark, "json", path, schema, options)


def read_xml(
    spark: SparkSession, path: str, schema: Schema = None, **options
) -> DataFrame:
    """Read each child of the XML root as a record with string fields. Set `rowTag` to select other elements."""
    return _read(spark, "xml", path, schema, options)


def read_parquet(
    spark: SparkSession, path: str, schema: Schema = None, **options
) -> DataFrame:
    """Read a Parquet file or folder."""
    return _read(spark, "parquet", path, schema, options)


def read_any(
    spark: SparkSession,
    path: str,
    schema: Schema = None,
    numbered: bool = True,
    **options,
) -> DataFrame:
    """Read a file or folder in the format given by its extension, or a dataset written by an earlier stage.

    A row ID is added to file inputs that lack one. Pass `numbered=False` to skip this when row order does not matter.
    """
    if not paths.exists(spark, path):
        raise MissingInput(f"Input {path} does not exist")
    if suffix(path) in SUFFIXES:
        return _read(spark, suffix(path), path, schema, options, numbered)
    if not paths.is_folder(spark, path):
        raise ValueError(
            f"Cannot tell the format of {path}; known suffixes are {', '.join(SUFFIXES)}"
        )
    parent, _, name = paths.qualify_path(spark, path).rpartition("/")
    return Dataset(spark, parent, name).read()


def discover_inputs(spark: SparkSession, folder: str) -> list[str]:
    """List the paths in a folder that `read_any` can read, sorted by name."""
    names = [
        name
        for name in paths.list_folder(spark, folder)
        if not name.startswith((".", "_"))
    ]
    readable = [
        name
        for name in names
        if suffix(name) in SUFFIXES or Dataset(spark, folder, name).exists()
    ]
    return [paths.join(folder, name) for name in readable]


def suffix(path: str) -> str:
    """Return a path's lowercase extension without the dot, or an empty string if it has none."""
    _, dot, extension = paths.base_name(path).rpartition(".")
    return extension.lower() if dot else ""


def stem(path: str) -> str:
    """Return a path's base name with any supported extension removed."""
    name = paths.base_name(path)
    return name.rpartition(".")[0] if suffix(name) in SUFFIXES else name


def _read(
    spark: SparkSession,
    file_format: str,
    path: str,
    schema: Schema,
    options: dict,
    numbered: bool = True,
) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = _SCANNERS[file_format](spark, str(path), struct, options)
    df = (
        _add_row_ids(add_position_columns(raw_df))
        if numbered and ROW_ID not in raw_df.columns
        else raw_df.drop(*POSITION_COLUMNS)
    )
    return df if file_format == "parquet" else null_non_finite(df)


def _add_row_ids(df: DataFrame) -> DataFrame:
    """Assign row IDs ordered by file name and position, regardless of how Spark splits the files. IDs may have gaps."""
    split_keys = list(POSITION_COLUMNS[:2])
    materialized_df = materialize(df, "input")
    numbered_df = join_lookup(
        materialized_df,
        add_surrogate_key(
            materialized_df.select(*split_keys).distinct(), "_split_no", split_keys
        ),
        split_keys,
    )
    row_id = f"shiftleft(_split_no - 1, {ROW_BITS}) + _place + 1"
    return numbered_df.selectExpr(
        f"{row_id} AS {ROW_ID}", *quote_identifiers(df.drop(*POSITION_COLUMNS).columns)
    )
