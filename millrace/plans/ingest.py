"""Ingest landed files into typed tables. Invalid records and files are quarantined with a reason."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.functions.parsing import parse_date, parse_flag, parse_number, parse_whole
from millrace.operators.columns import (
    coerce_date,
    coerce_numeric,
    require_columns_not_null,
)
from millrace.operators.reshape import infer_metric
from millrace.plans.results import JobResult
from millrace.session import run_concurrently
from millrace.sources.landed import (
    validate_landed_files,
    summarize_feeds,
    get_field_value,
    get_raw_field,
    read_records,
    read_xml_records,
)
from millrace.storage.schema import BIGINT, BOOLEAN, DATE, DOUBLE, INT, TEXT, TableSpec
from millrace.storage.scratch import materialize, scratch_scope
from millrace.storage.workspace import Workspace

CASE_FEEDS = ("cases", "cases_api")
CASE_COUNTS = ("confirmed", "deaths", "recovered")

LANDED_CASES = TableSpec(
    "landed_cases",
    {
        "file_id": BIGINT,
        "country": TEXT,
        "province": TEXT,
        "report_date": DATE,
        **dict.fromkeys(CASE_COUNTS, DOUBLE),
    },
    not_null=("file_id",),
)
LANDED_SERIES = TableSpec(
    "landed_series",
    {
        "file_id": BIGINT,
        "metric": TEXT,
        "country": TEXT,
        "province": TEXT,
        "report_date": DATE,
        "amount": DOUBLE,
    },
    not_null=("file_id", "report_date"),
)
LANDED_CHARTS = TableSpec(
    "landed_charts",
    {
        "file_id": BIGINT,
        "chart_date": DATE,
        "chart_rank": INT,
        "title": TEXT,
        "artist": TEXT,
        "weeks_on_chart": INT,
        "peak_position": INT,
        "last_week_rank": INT,
        "is_new": BOOLEAN,
    },
    not_null=("file_id", "chart_date", "chart_rank", "title", "artist"),
)
TABLES = (LANDED_CASES, LANDED_SERIES, LANDED_CHARTS)

QUARANTINE_SCHEMA = (
    "file_id bigint, file_name string, record_no bigint, problem string, record string"
)
_LINEAGE_COLUMNS = ("file_id", "file_name", "record_no", "problem", "record")


def parse_case_records(files: DataFrame) -> DataFrame:
    """Parse case files of any format into the `LANDED_CASES` columns plus lineage columns."""
    raw_df = read_records(files.filter(named("feed").isin(*CASE_FEEDS))).select(
        *_LINEAGE_COLUMNS,
        get_field_value("country/region", "country").alias("country"),
        get_field_value("province/state", "province").alias("province"),
        get_raw_field("date").alias("report_date"),
        *[get_raw_field(name).alias(name) for name in CASE_COUNTS],
    )
    return coerce_numeric(coerce_date(raw_df, ["report_date"]), CASE_COUNTS)


def parse_series_records(files: DataFrame) -> DataFrame:
    """Parse wide-format series files, adding the country, province and the metric inferred from the file name."""
    return read_records(files.filter("feed = 'wide'"), ["csv"]).withColumns(
        {
            "metric": infer_metric(named("file_name")),
            "country": get_field_value("country/region"),
            "province": get_field_value("province/state"),
        }
    )


def series_days(
    records: DataFrame, day_of: Callable[[Column], Column] = parse_date
) -> DataFrame:
    """Unpivot series records to one row per record and date. Date columns are detected from each file's header."""
    cells = records.selectExpr("*", "posexplode(names) AS (field_no, name)")
    dated_df = cells.withColumn("report_date", day_of(named("name")))
    daily_df = require_columns_not_null(
        dated_df, ["report_date"], parsed=["report_date"]
    )
    return daily_df.withColumn("amount", parse_number(F.get("fields", "field_no")))


def parse_chart_records(files: DataFrame) -> DataFrame:
    """Parse chart files into the `LANDED_CHARTS` columns plus lineage columns.

    Records missing a date, rank, title or artist, such as repeated header rows, are flagged as 'incomplete'.
    """
    source_fields = {
        name: name for name in LANDED_CHARTS.columns if name != "file_id"
    } | {"chart_rank": "rank"}
    raw_df = read_records(files.filter("feed = 'charts'"), ["csv"]).select(
        *_LINEAGE_COLUMNS,
        *[get_field_value(field).alias(name) for name, field in source_fields.items()],
    )
    parsers = {DATE: parse_date, INT: parse_whole, BOOLEAN: parse_flag}
    typed_df = raw_df.withColumns(
        {
            name: parsers[dtype](named(name))
            for name, dtype in LANDED_CHARTS.columns.items()
            if dtype in parsers
        }
    )
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in LANDED_CHARTS.not_null)
    return typed_df.withColumn(
        "problem", F.coalesce("problem", F.when(F.expr(is_incomplete), "incomplete"))
    )


def materialize_records(records: DataFrame) -> DataFrame:
    """Materialize the records for reuse, keeping the raw text only for invalid records."""
    return materialize(
        records.withColumn(
            "record", F.when(named("problem").isNotNull(), named("record"))
        ),
        "records",
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records whose `problem` is null."""
    return records.filter("problem IS NULL")


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """Return invalid records and files in `QUARANTINE_SCHEMA`. File-level entries have no record number."""
    return records.filter("problem IS NOT NULL").select(*_LINEAGE_COLUMNS)


def check_files(files: DataFrame, workspace: Workspace) -> JobResult:
    """Write the size and validation result of each landed file, and report totals per feed."""
    file_checks = workspace.processed("file_checks")
    file_checks.write(
        validate_landed_files(files).select(
            "file_id", "feed", "file_name", "size_bytes", "valid", "reason"
        )
    )
    feed_summaries = [
        row.asDict() for row in sorted(summarize_feeds(file_checks.read()).collect())
    ]
    return JobResult(
        file_checks.read(), workspace.report("file_checks", {"feeds": feed_summaries})
    )


def ingest_cases(files: DataFrame, workspace: Workspace) -> JobResult:
    """Load all valid records from the case files, including duplicates."""
    return _ingest(
        parse_case_records(files), lambda records: records, LANDED_CASES, workspace
    )


def ingest_series(files: DataFrame, workspace: Workspace) -> JobResult:
    """Load one row per valid record and date from the series files."""
    return _ingest(parse_series_records(files), series_days, LANDED_SERIES, workspace)


def ingest_charts(files: DataFrame, workspace: Workspace) -> JobResult:
    """Load valid chart records, deduplicating within each file because a resumed fetch can repeat records."""

    def dedupe_within_file(records: DataFrame) -> DataFrame:
        return records.select(*LANDED_CHARTS.columns).distinct()

    return _ingest(
        parse_chart_records(files), dedupe_within_file, LANDED_CHARTS, workspace
    )


def extract_xml_fields(files: DataFrame, workspace: Workspace) -> JobResult:
    """Explode XML records into one row per field with its raw text. Invalid files are quarantined.

    If a record repeats a field, the last value is kept. A record with no fields yields one row with a null field name.
    """
    records = materialize(read_xml_records(files), "records")
    quarantine = workspace.quarantine("xml_files")
    quarantine_result = quarantine.write(
        records.filter("problem IS NOT NULL").select("file_id", "file_name", "problem")
    )
    fields_df = get_valid_records(records).selectExpr(
        "*", "posexplode_outer(names) AS (place, field_name)"
    )
    deduped_df = fields_df.filter(
        "place IS NULL OR array_position(reverse(names), field_name) = size(names) - place"
    )
    output_df = deduped_df.selectExpr(
        "file_id",
        "int(record_no) AS record_no",
        "record_name",
        "field_name",
        "get(fields, place) AS field_value",
    )
    report = {
        "status": "success",
        "unusable_files": quarantine_result.rows,
        "reasons": quarantine.path,
    }
    return JobResult(output_df, workspace.report("xml_fields", report))


def _ingest(
    records: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    spec: TableSpec,
    workspace: Workspace,
) -> JobResult:
    warehouse = workspace.warehouse
    warehouse.create_table(spec)
    with scratch_scope(workspace.spark):
        parsed_df = materialize_records(records)
        write_result, quarantine_result = run_concurrently(
            workspace.spark,
            lambda: warehouse.write_table(
                transform(get_valid_records(parsed_df)), spec, "replace"
            ),
            lambda: workspace.quarantine(spec.name).write(
                get_quarantined_records(parsed_df)
            ),
        )
    report = {
        "status": write_result.status,
        "rows_loaded": write_result.rows,
        "quarantined": quarantine_result.rows,
    }
    return JobResult(warehouse.read(spec.name), workspace.report(spec.name, report))
