"""Strict CSV, JSON, XML and Parquet scans that either return every record or raise an error.

By default, Spark assumes that all files in a folder share one layout and silently skips data that does not match.
These scans account for each file's layout individually.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from gzip import GzipFile
from io import BytesIO
from itertools import batched
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.functions.names import named
from millrace.functions.records import (
    csv_parse_error,
    csv_fields,
    json_records,
    xml_children,
)
from millrace.operators.joins import join_materialized_lookup
from millrace.session import register_module_by_value
from millrace.storage import paths
from millrace.storage.scratch import materialize, create_scratch_folder

register_module_by_value(__name__)

POSITION_COLUMNS = ("_file", "_split_start", "_place")
# Number of low bits that `monotonically_increasing_id` uses for a row's position within its partition.
ROW_BITS = 33
LINE_BREAKS_SETTING = "spark.millrace.csv.lineBreaksInValues"

_RECORDS_PER_BATCH = 10_000
# Compressed text files are not splittable, so keep the staged files small.
_STAGED_RECORDS_PER_FILE = 200_000
_XML_RECORD_SCHEMA = pa.schema(
    {
        "_file": pa.string(),
        "_place": pa.int64(),
        "names": pa.list_(pa.string()),
        "fields": pa.list_(pa.string()),
    }
)


class MalformedInput(ValueError):
    """Raised when a file has records that cannot be parsed without losing or misaligning values."""


def add_position_columns(df: DataFrame) -> DataFrame:
    """Add `POSITION_COLUMNS` to a file scan so that records can be ordered by file and position within the file."""
    if set(POSITION_COLUMNS) <= set(df.columns):
        return df
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1).alias("_place"),
    )


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType | None, options: Mapping
) -> DataFrame:
    """Scan a Parquet file or folder."""
    return spark.read.load(path, "parquet", schema, **options)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None, options: Mapping
) -> DataFrame:
    """Scan CSV files with a common header, allowing missing trailing fields but not extra fields or unclosed quotes."""
    multiline = spark.conf.get(LINE_BREAKS_SETTING, "true")
    options = {
        "header": True,
        "multiLine": multiline,
        "escape": '"',
        "inferSchema": True,
        **options,
    }
    df = spark.read.load(
        path, "csv", schema, **{"enforceSchema": schema is not None, **options}
    )
    if "mode" not in options:
        _validate_csv(spark, path, len(df.columns), options)
    return df


def scan_json(
    spark: SparkSession, path: str, schema: StructType | None, options: Mapping
) -> DataFrame:
    """Scan files that each contain either JSON Lines or one JSON document (an array of records or a single record)."""
    options = {"mode": "FAILFAST", **options}
    if "multiLine" in options:
        return spark.read.load(path, "json", schema, **options)
    lines_df = add_position_columns(spark.read.text(path)).withColumn(
        "value", F.btrim("value", F.lit("\ufeff \t"))
    )
    lines_df = lines_df.filter("value != ''")
    is_record = F.expr("startswith(value, '{') AND endswith(value, '}')")
    is_json_lines = F.min_by(is_record, F.struct(*POSITION_COLUMNS[1:])).alias(
        "by_line"
    )
    layouts_df = materialize(
        lines_df.groupBy("_file").agg(is_json_lines, F.count("*").alias("lines")),
        "layouts",
    )
    json_lines_flags = {
        row.by_line for row in layouts_df.select("by_line").distinct().collect()
    }
    if len(json_lines_flags) < 2:
        return spark.read.load(
            path, "json", schema, multiLine=json_lines_flags == {False}, **options
        )
    return _scan_mixed_json(
        join_materialized_lookup(lines_df, layouts_df, ["_file"], "lines"),
        schema,
        options,
    )


def scan_xml(
    spark: SparkSession, path: str, schema: StructType | None, options: Mapping
) -> DataFrame:
    """Scan each child of the XML root as a record, with its children as fields. Without a schema, values are strings.

    If a record repeats a field, the last value is used. The `rowTag` option selects only elements with that tag and
    parses incrementally, so it supports files of any size. Files ending in `.gz` are decompressed on read.
    """
    if "rowTag" in options:
        return spark.read.load(
            path, "xml", schema, **{"inferSchema": False, "mode": "FAILFAST", **options}
        )
    files_df = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(path)
        .select("path", "content")
    )
    parsed_df = files_df.mapInArrow(
        _parse_xml,
        "_file string, _place bigint, names array<string>, fields array<string>",
    )
    records_df = materialize(parsed_df.withColumn("_split_start", F.lit(0)), "records")
    if schema is None:
        first_positions_df = (
            records_df.select(*POSITION_COLUMNS, F.posexplode("names"))
            .groupBy("col")
            .agg(F.min(F.struct(*POSITION_COLUMNS, "pos")))
        )
        sorted_fields = sorted(first_positions_df.collect(), key=lambda row: row[1])
        schema = StructType(
            [StructField(name, StringType()) for name, _ in sorted_fields]
        )

    def extract_field(field: StructField) -> Column:
        index_from_end = F.nullif(
            F.array_position(F.reverse("names"), field.name), F.lit(0)
        ).cast("int")
        return (
            F.try_element_at("fields", -index_from_end)
            .cast(field.dataType)
            .alias(field.name)
        )

    return records_df.select(*map(extract_field, schema), *POSITION_COLUMNS)


def _validate_csv(spark: SparkSession, path: str, width: int, options: Mapping) -> None:
    """Raise on malformed CSV. An extra schema column makes Spark expose the raw text of records that do not fill it."""
    schema = ", ".join(
        f"{name} string"
        for name in [*(f"field_{index}" for index in range(width)), "surplus", "record"]
    )
    raw_df = spark.read.load(
        path, "csv", schema, **options, columnNameOfCorruptRecord="record"
    )
    sep = options.get("sep", options.get("delimiter", ","))
    text = F.regexp_replace("record", r"\A[\r\n]+|\r?\n\z", "")
    record = (
        text
        if sep == ","
        else F.replace(F.translate(text, ",", "_"), F.lit(sep), F.lit(","))
    )
    parse_error = csv_parse_error(
        record, csv_fields(record), F.array(*raw_df.columns[:width])
    )
    parse_error = F.when(named("surplus").isNotNull(), "too_many_fields").otherwise(
        parse_error
    )
    malformed_df = raw_df.select(
        "_metadata.file_path", parse_error.alias("fault"), "field_0"
    ).filter("fault IS NOT NULL")
    if width and (first_error := malformed_df.first()):
        raise MalformedInput(
            f"{first_error.file_path}: {first_error.fault} in the record that starts {str(first_error.field_0)[:60]!r}"
        )


def _scan_mixed_json(
    lines_df: DataFrame, schema: StructType | None, options: Mapping
) -> DataFrame:
    """Stage all files as JSON Lines, preserving record positions, so that a single read resolves the schema."""
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(*POSITION_COLUMNS[1:], "value"))
    )["value"]
    documents_df = (
        lines_df.filter("NOT by_line")
        .groupBy("_file")
        .agg(F.array_join(sorted_lines, "\n").alias("body"))
    )
    parsed_records = json_records(
        F.expr("IF(startswith(body, '['), body, concat('[', body, ']'))")
    )
    records = F.coalesce(
        parsed_records,
        F.raise_error(F.concat("_file", F.lit(" is not well-formed JSON"))),
    )
    exploded_df = documents_df.select("_file", F.lit(0), F.posexplode(records)).toDF(
        *POSITION_COLUMNS, "value"
    )
    all_records_df = (
        lines_df.filter("by_line").select(*POSITION_COLUMNS, "value").union(exploded_df)
    )

    spark = lines_df.sparkSession
    staging_path = paths.join(create_scratch_folder(spark, "json"), "records")
    line = F.format_string(
        '{"place": %s, "record": %s}',
        F.to_json(F.struct(*POSITION_COLUMNS)),
        F.translate("value", "\n", " "),
    )
    all_records_df.select(line).write.option(
        "maxRecordsPerFile", _STAGED_RECORDS_PER_FILE
    ).text(staging_path, "lz4")
    staging_schema = schema and StructType().add(
        "place", all_records_df.select(*POSITION_COLUMNS).schema
    ).add("record", schema)
    return spark.read.load(staging_path, "json", staging_schema, **options).select(
        "record.*", "place.*"
    )


def _parse_xml(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        buffer = BytesIO(file["content"])
        document = GzipFile(fileobj=buffer) if file["path"].endswith(".gz") else buffer
        try:
            for chunk in batched(enumerate(xml_children(document)), _RECORDS_PER_BATCH):
                rows = [
                    {"_file": file["path"], "_place": position, **record}
                    for position, record in chunk
                ]
                yield pa.RecordBatch.from_pylist(rows, _XML_RECORD_SCHEMA)
        except ParseError as error:
            raise ValueError(
                f"{file['path']} is not well-formed XML: {error}"
            ) from None
