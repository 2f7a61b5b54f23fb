"""Landing zone ingestion, one row per file: `file_id`, `feed`, `file_name`, `landed_at` and the full `body`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.functions.records import (
    csv_parse_error,
    csv_fields,
    csv_records,
    json_fields,
    json_records,
    xml_records,
)
from millrace.functions.text import blank_to_null, strip
from millrace.session import get_shuffle_partition_count

# Feeds served by web APIs, which return an error page or a short status table on failure.
API_FEEDS = ("cases_api",)
MIN_API_COLUMNS = 3
# File validation checks the header and this many records. Later errors invalidate only the affected record.
VALIDATION_SAMPLE_SIZE = 5

_RECORDS_PER_CHUNK = 1000
_SPLITTERS = {"csv": csv_records, "json": json_records}


def read_landed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under `<folder>/<feed>/` into a DataFrame with one row per file.

    Spark lists zero-byte files but does not scan them, so they are added from its file listing with a null
    `landed_at`. The listing stays in the JVM.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    scanned_df = files_df.withColumn("path", F.substring_index("path", "/", -2))
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        files_df._jdf.inputFiles()
    ).toSeq()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(
            input_files, spark._jvm.Encoders.STRING()
        ).toDF(),
        spark,
    )
    listed_df = uris_df.selectExpr(
        "substring_index(url_decode(replace(value, '+', '%2B')), '/', -2) AS path"
    )
    empty_df = listed_df.join(scanned_df, "path", "left_anti")
    return scanned_df.unionByName(
        empty_df.withColumn("content", F.lit(b"")), allowMissingColumns=True
    ).selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "substring_index(path, '/', 1) AS feed",
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS landed_at",
        r"regexp_replace(make_valid_utf8(CAST(content AS STRING)), r'\A\x{FEFF}', '') AS body",
    )


def validate_landed_files(files_df: DataFrame) -> DataFrame:
    """Validate each file, adding `format`, `size_bytes`, `valid` and `reason` ('ok' or the first failed check).

    Any file can fail as 'missing' or 'empty'. CSV files can also fail as 'unparsable' or 'no_rows', and CSV files
    from an API feed as 'html' (an error page) or 'few_columns'.
    """
    body = named("body")
    sample = named("_start")
    header = named("_header")
    is_api_feed = named("feed").isin(*API_FEEDS)
    reason = (
        F.when(body.isNull(), "missing")
        .when(body == "", "empty")
        .when(sample.isNull(), "ok")
        .when(
            F.exists(
                sample,
                lambda record: csv_parse_error(
                    record, csv_fields(record), header
                ).isNotNull(),
            ),
            "unparsable",
        )
        .when(F.array_size(sample) < 2, "no_rows")
        .when(is_api_feed & F.lower(F.get(header, 0)).rlike("<html|<!doctype"), "html")
        .when(is_api_feed & (F.array_size(header) < MIN_API_COLUMNS), "few_columns")
        .otherwise("ok")
    )
    return (
        files_df.selectExpr(
            "*", r"lower(regexp_extract(file_name, r'\.([^.]*)\z', 1)) AS format"
        )
        .withColumn(
            "_start",
            F.when(
                named("format") == "csv", csv_records(body, 1 + VALIDATION_SAMPLE_SIZE)
            ),
        )
        .withColumn("_header", csv_fields(F.get(sample, 0)))
        .withColumn("reason", reason)
        .selectExpr(
            "* EXCEPT (_start, _header)",
            "bigint(octet_length(body)) AS size_bytes",
            "reason = 'ok' AS valid",
        )
    )


def summarize_feeds(validated_df: DataFrame) -> DataFrame:
    """Return the file count, valid file count and total size in megabytes for each feed."""
    megabytes = "round(coalesce(sum(size_bytes), 0) / 1048576, 2) AS megabytes"
    return validated_df.groupBy("feed").agg(
        *map(F.expr, ["count(*) AS files", "count_if(valid) AS valid_files", megabytes])
    )


def read_records(
    files_df: DataFrame, formats: Sequence[str] = ("csv", "json", "xml")
) -> DataFrame:
    """Parse landed files into one row per record.

    Each row has its source file, 1-based `record_no`, raw `record` text, field `names`, `fields` and any `problem`.
    Field names are trimmed and lowercased. An invalid file produces one row with its problem and no record data.
    CSV and JSON files are split into chunks and repartitioned, so a large file is parsed by many tasks in parallel.
    Only XML files are parsed in Python.
    """
    validated_df = validate_landed_files(files_df)
    is_xml = (named("format") == "xml").eqNullSafe(True) & F.lit("xml" in formats)
    chunks_df = _split_into_chunks(
        validated_df.filter(~is_xml), [name for name in formats if name in _SPLITTERS]
    )
    records_df = _parse_chunks(
        chunks_df.repartition(
            get_shuffle_partition_count(files_df.sparkSession), "file_id", "slice_no"
        )
    )
    if "xml" not in formats:
        return records_df
    xml_df = read_xml_records(files_df).withColumn(
        "names", _normalize_field_names(named("names"))
    )
    return records_df.unionByName(xml_df.drop("record_name"), allowMissingColumns=True)


def read_xml_records(files_df: DataFrame) -> DataFrame:
    """Parse XML files into one row per child of the root element.

    Each row has its source file, `record_no`, `record_name`, field `names` and `fields`. Names and values are not
    normalized. An invalid file produces one row with its `problem` and no record data.
    """
    xml_df = files_df.filter(r"file_name RLIKE r'(?i)\.xml\z'").withColumn(
        "records", xml_records(named("body"))
    )
    error_expr = "IF(body IS NULL, 'missing', IF(body = '', 'empty', IF(records IS NULL, 'ill_formed', NULL)))"
    records_df = xml_df.selectExpr(
        "file_id", "file_name", f"{error_expr} AS problem", "records"
    ).selectExpr("* EXCEPT (records)", "posexplode_outer(records) AS (place, child)")
    return records_df.filter("child IS NOT NULL OR problem IS NOT NULL").selectExpr(
        "file_id",
        "file_name",
        "place + 1L AS record_no",
        "child.name AS record_name",
        "child.names",
        "child.fields",
        "problem",
    )


def get_raw_field(*names: str) -> Column:
    """Return the value of the first field matching any of `names` in a `read_records` row, or null if none match."""
    positions = ", ".join(
        f"nullif(array_position(names, '{name}'), 0)" for name in names
    )
    return F.expr(f"get(fields, int(least({positions}, NULL)) - 1)")


def get_field_value(*names: str) -> Column:
    """Return the trimmed `get_raw_field` value, or null if it is missing or blank."""
    return blank_to_null(get_raw_field(*names))


def _split_into_chunks(validated_df: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Split each file into numbered chunks of `records`, each with the file's CSV `header` and `problem`, if any."""
    file_format = named("format")
    records = named("records")
    body = F.when(named("valid"), named("body"))
    is_csv = file_format == "csv"
    split_exprs = [
        _SPLITTERS[name](F.when(file_format == name, body)) for name in formats
    ]
    error_expr = (
        F.when(~named("valid"), named("reason"))
        .when(~file_format.isin(*formats), "unknown_format")
        .when(records.isNull(), "ill_formed")
    )
    chunk_starts = F.sequence(
        F.lit(1), F.array_size(records) + 1, F.lit(_RECORDS_PER_CHUNK)
    )
    chunks = F.transform(
        chunk_starts,
        lambda start: F.slice(records, start + is_csv.cast("int"), _RECORDS_PER_CHUNK),
    )
    return (
        validated_df.withColumn("records", F.coalesce(*split_exprs))
        .withColumns(
            {
                "problem": error_expr,
                "header": F.when(is_csv, F.get(records, 0)),
                "slices": chunks,
            }
        )
        .select(
            "file_id",
            "file_name",
            "format",
            "problem",
            "header",
            F.posexplode_outer("slices"),
        )
        .withColumnsRenamed({"pos": "slice_no", "col": "records"})
    )


def _normalize_field_names(names: Column) -> Column:
    return F.transform(names, lambda name: F.lower(strip(name)))


def _parse_chunks(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into one row per record and parse each record into field names and values."""
    record, json_map, fields, header = map(
        named, ["record", "members", "fields", "header"]
    )
    is_csv = named("format") == "csv"
    return (
        chunks_df.withColumn("header", _normalize_field_names(csv_fields(header)))
        .selectExpr(
            "* EXCEPT (records)",
            "posexplode(coalesce(records, array(NULL))) AS (place, record)",
        )
        .withColumn("members", json_fields(F.when(~is_csv, record)))
        .withColumn(
            "fields",
            F.when(is_csv, csv_fields(record)).otherwise(F.map_values(json_map)),
        )
        .select(
            "file_id",
            "file_name",
            F.expr(f"slice_no * {_RECORDS_PER_CHUNK}L + place + 1 AS record_no"),
            "record",
            F.coalesce(header, _normalize_field_names(F.map_keys(json_map))).alias(
                "names"
            ),
            "fields",
            F.coalesce(
                "problem", F.when(is_csv, csv_parse_error(record, fields, header))
            ).alias("problem"),
        )
    )
