"""Tests for landed file validation and ingestion, checked against a character-by-character reference parser."""

import random
from collections import defaultdict
from contextlib import suppress
from datetime import date
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.functions.records import csv_parse_error, csv_fields, csv_records
from millrace.plans.epidemic.series import load_landed_series
from millrace.plans.ingest import ingest_cases, extract_xml_fields
from millrace.queries import landed
from millrace.settings import Settings
from millrace.sources.landed import read_landed_folder
from tests import brute_force
from tests.brute_force import (
    parse_case_rows,
    day,
    field,
    number,
    parse_records,
    validate_file,
)
from tests.compare import assert_rows

FILE_SCHEMA = "file_id long, feed string, file_name string, body string"


@pytest.fixture(scope="module")
def files(feeds):
    return pq.read_table(Path(feeds) / "landed_files.parquet").to_pylist()


def test_csv_parsing_matches_reference_on_fuzzed_input(table):
    # Generate synthetic CSV documents that are deliberately malformed.
    rng = random.Random(8)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", " ", "\\"]
    documents = {
        "".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(4000)
    }
    documents.add('a,"' + 'x""\n' * 50000 + '"\n' + "," * 50000)

    def parse_fields(record):
        return F.when(
            csv_parse_error(record, F.array(), F.array()).isNull(), csv_fields(record)
        )

    parsed_df = table("body string", zip(documents)).select(
        "body", F.transform(csv_records(F.col("body")), parse_fields)
    )
    assert dict(parsed_df.collect()) == {
        document: brute_force.parse_csv_rows(document) for document in documents
    }


def test_file_validation_results_and_feed_totals_match_reference(
    spark, feeds, files, workspace
):
    sizes = {
        file["file_id"]: None if file["body"] is None else len(file["body"].encode())
        for file in files
    }
    expected = [
        (
            f["file_id"],
            f["feed"],
            f["file_name"],
            sizes[f["file_id"]],
            validate_file(f) == "ok",
            validate_file(f),
        )
        for f in files
    ]
    assert {row[-1] for row in expected} >= {
        "ok",
        "missing",
        "unparsable",
        "no_rows",
        "html",
        "few_columns",
    }
    assert_rows(landed.check_landed_files(spark, feeds, workspace.root), expected)

    rows_by_feed = {
        feed: [row for row in expected if row[1] == feed]
        for feed in sorted({row[1] for row in expected})
    }
    expected_totals = [
        (
            feed,
            len(rows),
            sum(row[4] for row in rows),
            round(sum(row[3] or 0 for row in rows) / 2**20, 2),
        )
        for feed, rows in rows_by_feed.items()
    ]
    assert [
        tuple(summary.values())
        for summary in workspace.read_report("file_checks")["feeds"]
    ] == expected_totals
    assert_rows(landed.landed_file_metadata(spark, feeds), expected_totals)


def test_ingest_case_files_loads_valid_rows_and_quarantines_invalid_input(
    spark, feeds, files, workspace
):
    expected = [
        (file["file_id"], *row) for file in files for row in parse_case_rows(file)
    ]
    assert_rows(landed.ingest_case_files(spark, feeds, workspace.root), expected)
    quarantined = {
        (row.file_name, row.record_no, row.problem)
        for row in workspace.quarantine("landed_cases").read().collect()
    }
    assert quarantined >= {
        ("none.csv", None, "missing"),
        ("no_suffix", None, "unknown_format"),
        ("cut.xml", None, "ill_formed"),
        ("object.json", None, "ill_formed"),
        ("late_faults.csv", 6, "too_many_fields"),
        ("late_faults.csv", 8, "unclosed_quote"),
    }
    assert not any(name in ("nothing.json", "large.csv") for name, _, _ in quarantined)


def test_ingest_wide_files_unpivots_date_columns(spark, feeds, files):
    metric_by_keyword = {
        "confirmed": "confirmed",
        "death": "deaths",
        "recover": "recovered",
    }
    expected = [
        (
            file["file_id"],
            next(
                (
                    metric
                    for keyword, metric in metric_by_keyword.items()
                    if keyword in file["file_name"].lower()
                ),
                None,
            ),
            field(record, "country/region"),
            field(record, "province/state"),
            day(name),
            number(value),
        )
        for file in files
        if file["feed"] == "wide"
        for record in parse_records(file)
        for name, value in record
        if day(name)
    ]
    assert_rows(landed.ingest_wide_files(spark, feeds), expected)


def test_read_xml_records_returns_one_row_per_field(spark, feeds, files):
    expected = []
    for file in files:
        with suppress(ElementTree.ParseError):
            root = (
                ElementTree.fromstring(file["body"] or "")
                if file["file_name"].lower().endswith(".xml")
                else []
            )
            for record_no, record in enumerate(root, start=1):
                fields = {child.tag: child.text for child in record} or {None: None}
                expected += [
                    (file["file_id"], record_no, record.tag, *entry)
                    for entry in fields.items()
                ]
    assert_rows(landed.read_xml_records(spark, feeds), expected)


def test_extract_xml_fields_preserves_values_and_quarantines_invalid_files(
    table, workspace
):
    valid_xml = '<?xml version="1.0" encoding="latin-1"?>'
    valid_xml += '<a><r k="v"><n>1</n><N/><n> 0<!--c-->07&#233;é<i>x</i>y</n></r></a>'
    bodies = [valid_xml, None, "", "<a><r><n>1</n></r>", "<a><r/></a><b/>", "<a/>"]
    files_df = table(
        FILE_SCHEMA,
        [(file_id, "any", "f.XML", body) for file_id, body in enumerate(bodies)],
    )
    assert_rows(
        extract_xml_fields(files_df, workspace).rows,
        [(0, 1, "r", "N", None), (0, 1, "r", "n", " 007éé")],
    )
    expected_errors = enumerate(
        ["missing", "empty", "ill_formed", "ill_formed"], start=1
    )
    assert_rows(
        workspace.quarantine("xml_files").read().drop("file_name"), expected_errors
    )


def test_per_metric_series_files_are_aggregated_by_country(table, workspace):
    header = "Province/State,Country/Region,11-03-2020,3/11/20,31-02-20\n"
    bodies = {
        "confirmed.csv": f"{header}N,Peru,10.5,7,7\nS,Peru,9,7,7\n,Peru,,7,7\nN,Peru,7,7,7\n,Atlantis,1,1,1\n",
        "confirmed_again.csv": "Country/Region,2020-03-11\nPeru,7\n",
        "Deaths.csv": "Country/Region,11-3-20,12-3-20\nPeru,1,1e40\n",
        "hospital.csv": "Country/Region,11-3-20\nPeru,1\n",
        "recovered.csv": None,
    }
    files_df = table(
        FILE_SCHEMA,
        [(file_id, "wide", *file) for file_id, file in enumerate(bodies.items())],
    )
    assert (
        load_landed_series(files_df.filter("file_id > 2"), workspace).report["status"]
        == "completed_with_warnings"
    )
    first_run, second_run = (load_landed_series(files_df, workspace) for _ in range(2))
    issue_counts = [
        first_run.report[name]
        for name in (
            "unusable_records",
            "false_day_headers",
            "rejected_cells",
            "unused_files",
        )
    ]
    assert (
        first_run.report["status"],
        issue_counts,
        second_run.report["days"]["rows_loaded"],
    ) == ("success", [1, 1, 3, 3], 0)
    assert_rows(
        second_run.rows.select(
            "report_date", "confirmed_cases", "deaths", "recoveries", "mortality_rate"
        ),
        [
            (date(2020, 3, 11), 20, 1, None, Decimal("0.05")),
            (date(2020, 3, 12), None, None, None, None),
        ],
    )


def test_transform_case_files_rejects_unsupported_fill_strategy(spark, feeds):
    with pytest.raises(ValueError, match="only by interpolation"):
        landed.transform_case_files(
            spark, feeds, settings=Settings(fill_strategy="median")
        )


def test_ingest_chart_files_matches_reference(spark, feeds, files):
    def parse_int_field(record, name):
        value = number(field(record, name))
        return (
            int(value)
            if value is not None and value.is_integer() and -(2**31) <= value < 2**31
            else None
        )

    rows = {
        (
            file["file_id"],
            day(field(record, "chart_date")),
            parse_int_field(record, "rank"),
            field(record, "title"),
            field(record, "artist"),
            *(
                parse_int_field(record, name)
                for name in ("weeks_on_chart", "peak_position", "last_week_rank")
            ),
            (field(record, "is_new") or "").lower() in ("true", "1"),
        )
        for file in files
        if file["feed"] == "charts"
        for record in parse_records(file)
    }
    assert_rows(
        landed.ingest_chart_files(spark, feeds),
        [row for row in rows if None not in row[:5]],
    )


def compute_file_stats(rows):
    distinct_rows = list(dict.fromkeys(rows))
    series_by_location = defaultdict(list)
    for row in sorted(distinct_rows, key=lambda row: row[2] or date.max):
        series_by_location[row[:2]].append(row)
    interpolated_columns = [
        [
            v
            for series in series_by_location.values()
            for v in brute_force.interpolate([row[i] for row in series])
        ]
        for i in (3, 4, 5)
    ]
    keep_mask = [
        2 * column.count(None) <= len(distinct_rows) for column in interpolated_columns
    ]
    confirmed_sum = None
    if keep_mask[0]:
        confirmed = [value for value in interpolated_columns[0] if value is not None]
        q1, q3 = np.quantile(confirmed, [0.25, 0.75])
        confirmed_sum = float(
            np.clip(confirmed, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)).sum()
        )
    missing_after = sum(
        column.count(None)
        for column, keep in zip(interpolated_columns, keep_mask)
        if keep
    )
    missing_before = sum(row[3:].count(None) for row in rows)
    return (
        len(rows),
        len(distinct_rows),
        missing_before,
        missing_after,
        keep_mask.count(False),
        confirmed_sum,
    )


def test_transform_case_files_uses_per_file_statistics(
    spark, feeds, files, workspace, tmp_path
):
    expected = [
        (file["file_id"], *compute_file_stats(rows))
        for file in files
        if (rows := parse_case_rows(file))
    ]
    assert_rows(landed.transform_case_files(spark, feeds, workspace.root), expected)
    output_df = workspace.processed("transformed_landed_cases").read()
    assert_rows(
        output_df.groupBy("file_id").count(),
        [(stats[0], stats[2]) for stats in expected],
    )
    assert (
        output_df.filter("deaths > confirmed").isEmpty()
        and "cases_per_million" not in output_df.columns
    )
    assert len(
        list(tmp_path.glob("workspace/processed/transformed_landed_cases/file_id=*"))
    ) == len(expected)
    assert workspace.read_report("landed_case_figures")["rows_in"] == sum(
        stats[1] for stats in expected
    )


def test_ingestion_from_disk_is_consistent_across_formats(spark, workspace, tmp_path):
    cases_dir = tmp_path / "landing" / "cases"
    cases_dir.mkdir(parents=True)
    (cases_dir / "a.csv").write_text(
        "Country,Date,Confirmed\nAña,1/2/21,3\n", encoding="utf-8-sig"
    )
    (cases_dir / "b.json").write_text(
        '[{"country": "Aña", "date": "2021-01-02", "confirmed": 3}]', encoding="utf-8"
    )
    (cases_dir / "c.xml").write_text(
        "<t><row><Confirmed>3</Confirmed><Country>Aña</Country><Date>1/2/2021</Date></row></t>",
        "utf-8",
    )
    cases_df = ingest_cases(
        read_landed_folder(spark, str(cases_dir.parent)), workspace
    ).rows
    assert_rows(
        cases_df.drop("file_id"), [("Aña", None, date(2021, 1, 2), 3.0, None, None)] * 3
    )
