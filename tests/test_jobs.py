"""Integration tests for jobs: raw file inputs, idempotency, restarts, missing inputs and partial failures."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from millrace.plans.epidemic import tables
from millrace.plans.epidemic.deliveries import append_delivery, merge_revisions
from millrace.plans.epidemic.job import load_epidemic, route_files, run_epidemic
from millrace.plans.epidemic.series import load_case_series
from millrace.plans.loading import load_table
from millrace.plans.music.backfill import assign_track_ids
from millrace.plans.results import STATUS_WITH_WARNINGS, JobFailed, overall_status
from millrace.plans.steps import Steps
from millrace.queries.epidemic import epi_clean
from millrace.queries.music import load_chart_entries, music_load
from millrace.settings import Settings
from millrace.sources.files import read_any, read_csv
from millrace.storage.datasets import MissingInput
from millrace.storage.workspace import Workspace
from tests.compare import assert_rows, collect_sorted_rows

CHART_SCHEMA = "line_no long, chart_name string, chart_date string, chart_rank int, title string, artist string"
COUNTS = {"confirmed": 20, "deaths": 1, "recovered": 5}
REPORT_SCHEMA = "line_no long, country string, iso_code string, report_date string, confirmed long, last_update timestamp_ntz"


def test_read_csv_numbers_rows_in_file_order(spark, inbox, configured):
    input_dir = inbox(
        {
            "parts/a.csv": "n\n0\n1\n",
            "parts/b.csv": "n\n" + "".join(f"{n}\n" for n in range(2, 900)),
        }
    )
    with configured("spark.sql.files.maxPartitionBytes", 500):
        rows = collect_sorted_rows(
            read_csv(spark, f"{input_dir}/parts", multiLine=False)
        )
    assert [n for _, n in rows] == list(range(900))


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("an array.json", '\n[{"n": 1},\n{"n": 2}]'),
        ("lines.json", '{"n": 1}\n{"n": 2}\n'),
        (
            "days.xml",
            '<?xml version="1.0"?><!-- <a><b> --><all><day><n>1</n></day><day><n>2</n></day></all>',
        ),
    ],
)
def test_json_and_xml_layout_detection_ignores_files_without_records(
    spark, inbox, name, content
):
    empty_content = "<all/>" if name.endswith(".xml") else "\n"
    input_dir = inbox({f"{name}/part-0": empty_content, f"{name}/part-1": content})
    assert_rows(
        read_any(spark, f"{input_dir}/{name}", numbered=False),
        zip("12" if name.endswith(".xml") else (1, 2)),
    )


def test_read_any_raises_on_unknown_format_or_missing_input(spark, inbox):
    input_dir = inbox({"notes.txt": "n\n1\n"})
    with pytest.raises(ValueError, match="Cannot tell the format"):
        read_any(spark, f"{input_dir}/notes.txt")
    with pytest.raises(MissingInput):
        read_any(spark, f"{input_dir}/gone.csv")


def test_transform_is_consistent_across_formats_and_isolates_file_failures(
    command, inbox, workspace
):
    daily_counts = [("1/1/21", 10), ("1/2/21", None), ("1/3/21", 30), ("1/3/21", 30)]
    xml_template = (
        "<row><Country>A</Country><Date>{}</Date><Confirmed>{}</Confirmed></row>"
    )
    input_dir = inbox(
        {
            "a.csv": "Country,Date,Confirmed\n"
            + "".join(f"A,{day},{n or ''}\n" for day, n in daily_counts),
            "b.json": json.dumps(
                [
                    {"Country": "A", "Date": day, "Confirmed": n}
                    for day, n in daily_counts
                ]
            ),
            # Deliberately corrupt test file.
            "bad.parquet": "this is not Parquet",
            "c.xml": "<t>"
            + "".join(xml_template.format(day, n or "") for day, n in daily_counts)
            + "</t>",
        }
    )
    exit_code, report = command("transform", "--input", input_dir)
    assert (
        exit_code,
        report["status"],
        report["rows_before"],
        report["rows_after"],
    ) == (1, "partial_success", 12, 9)
    assert [file["status"] for file in report["files"]] == [
        "success",
        "success",
        "failed",
        "success",
    ]
    for name in "abc":
        output_df = (
            workspace.processed(f"transformed_{name}")
            .read()
            .select("Date", "Confirmed", "new_cases")
        )
        assert_rows(
            output_df,
            [
                (date(2021, 1, 1), 10, 0),
                (date(2021, 1, 2), 20, 10),
                (date(2021, 1, 3), 30, 10),
            ],
        )


def test_unknown_step_raises_before_any_step_runs(table):
    registry, calls = Steps(), []
    registry.register("spy", calls.append)
    with pytest.raises(ValueError, match="Unknown steps"):
        registry.run(table("n int", [(1,)]), ["spy", "polisher"])
    assert not calls


def test_failed_step_records_error_and_passes_input_through(table):
    registry = Steps()
    registry.register("typo", lambda df: df.select("m"))
    registry.register("odd_only", lambda df: df.filter("n % 2 = 1"))
    result_df, reports = registry.run(
        table("n int", [(1,), (2,)]), ["typo", "odd_only"]
    )
    assert [(step.status, step.rows_in, step.rows_out) for step in reports] == [
        ("failed", 2, 2),
        ("success", 2, 1),
    ]
    assert "UNRESOLVED_COLUMN" in reports[0].error
    assert_rows(result_df, [(1,)])


def test_query_raises_when_step_fails(spark, feeds, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr("millrace.plans.steps.clean", raise_disk_full)
    with pytest.raises(JobFailed, match="disk full"):
        epi_clean(spark, feeds)


def test_overall_status():
    assert overall_status(["success", "skipped"]) == "success"
    assert overall_status(["success", "failed"]) == "partial_success"
    assert overall_status(["failed", "skipped"]) == "failed"
    assert (
        overall_status(["skipped"])
        == overall_status(["success", STATUS_WITH_WARNINGS])
        == STATUS_WITH_WARNINGS
    )


def test_settings_are_loaded_from_toml_and_validated(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('steps = ["validator"]\nlast_chart_day = 2020-01-01\n')
    assert Settings.from_toml(str(path)) == Settings(
        steps=("validator",), last_chart_day=date(2020, 1, 1)
    )
    for invalid_entry in ("colour = 1", 'outlier_method = "guess"'):
        path.write_text(invalid_entry)
        with pytest.raises(ValueError):
            Settings.from_toml(str(path))


def test_files_are_routed_by_name():
    paths = [
        "in/World_Population.csv",
        "in/covid_cases.csv",
        "in/more_cases.csv",
        "in/vaccines.json",
        "test/notes.csv",
    ]
    assert route_files(paths) == {
        "countries": paths[:1],
        "covid_cases": paths[1:3],
        "vaccinations": [paths[3]],
    }


def test_load_reads_all_files_for_table_and_reports_unused_inputs(inbox, workspace):
    series_files = {
        f"series_{metric}.csv": f"line_no,Country,13-03-2020\n1,Peru,{n}\n"
        for metric, n in COUNTS.items()
    }
    input_dir = inbox(
        {
            "cases_2021.csv": "line_no,Country,Date,Confirmed\n1,Peru,2021-01-01,30\n2,Peru,2021-01-02,31\n",
            "cases_2022.csv": "line_no,iso_code,Date,Confirmed\n1,PER,1/1/22,n/a\n0,PER,1/2/21,99\n",
            "notes.txt": "",
            "weather.csv": "line_no\n1\n",
            **series_files,
        }
    )
    report = load_epidemic(input_dir, workspace, check=False)
    assert len(report["inputs"]["covid_cases"]) == 5 and report["unused_inputs"] == [
        "notes.txt",
        "weather.csv",
    ]
    cases_df = workspace.warehouse.read("covid_cases")
    assert_rows(
        cases_df.select(
            "report_date", "confirmed_cases", "deaths", "recoveries", "mortality_rate"
        ),
        [
            (date(2020, 3, 13), 20, 1, 5, Decimal("0.05")),
            (date(2021, 1, 1), 30, None, None, None),
            (date(2021, 1, 2), 31, None, None, None),
            (date(2022, 1, 1), None, None, None, None),
        ],
    )


def test_load_without_matching_inputs_completes_with_warnings(inbox, workspace):
    assert (
        load_epidemic(inbox({"weather.csv": "n\n1\n"}), workspace, check=False)[
            "status"
        ]
        == STATUS_WITH_WARNINGS
    )


def test_load_supports_fail_append_and_replace_modes(inbox, workspace, command):
    def run_load(mode, confirmed):
        input_dir = inbox(
            {
                "cases.csv": f"line_no,iso_code,Date,Confirmed\n1,PER,1/1/21,{confirmed}\n"
            }
        )
        exit_code, _ = command(
            "load", "--input", input_dir, "--mode", mode, "--no-check"
        )
        return exit_code, *(
            row.confirmed_cases
            for row in workspace.warehouse.read("covid_cases").collect()
        )

    assert [
        run_load("fail", 1),
        run_load("append", 2),
        run_load("replace", 3),
        run_load("fail", 4),
    ] == [(0, 1), (0, 1), (0, 3), (1, 3)]


def test_chart_entry_counts_match_between_standalone_and_full_music_load(
    spark, feeds, workspace
):
    load_chart_entries(spark, feeds, workspace.root)
    music_load(spark, feeds, workspace.root)
    standalone_report = workspace.read_report("load_chart_entries")
    full_load_report = workspace.read_report("music_load")["tables"][2]
    assert all(
        standalone_report[metric] == full_load_report[metric]
        for metric in ("rows_read", "rows_duplicate", "rows_loaded")
    )


def test_load_skips_missing_inputs_isolates_failures_and_is_idempotent(
    inbox, workspace, command
):
    input_dir = inbox(
        {
            "countries.csv": (
                "Country,Region,GDP per capita\nUS,Americas,1.005\nUnited States,Other,2\nAtlantis,Sea,3\n"
            ),
            "covid_cases.csv": "Country,Confirmed\nUS,1\n",
            "tests.csv": "Country/Region,Date,New_Tests\nUS,1/1/21,5\nTrinidad and Tobago,1/1/21,6\n",
        }
    )
    first_run = load_epidemic(input_dir, workspace)
    second_run = load_epidemic(input_dir, workspace)
    assert first_run["status"] == "partial_success"
    table_results = [
        (table["status"], table["rows_loaded"], table["orphan_rows"])
        for table in first_run["tables"]
    ]
    assert table_results == [
        ("success", 1, 0),
        ("failed", 0, 0),
        ("skipped", 0, 0),
        ("success", 2, 1),
    ]
    assert_rows(
        workspace.quarantine("epidemic_load_violations").read(),
        [("testing", "TTO", 0, 0, 1)],
    )
    assert "no column for report_date" in first_run["tables"][1]["error"]
    assert (
        second_run["tables"][3]["rows_loaded"],
        second_run["tables"][3]["rows_already_stored"],
    ) == (0, 2)

    query = "SELECT gdp_per_capita, new_tests FROM countries JOIN testing USING (country_code) WHERE continent = :where"
    assert command("sql", query, "--param", "where=Americas")[0] == 0
    assert_rows(workspace.output("sql_result").read(), [(Decimal("1.01"), 5)])
    assert "artists" in command("tables")[1]["missing_tables"]


def test_load_report_reconciles_row_counts_and_invalid_values(table, workspace):
    rows = [
        (1, "ABC", "1/1/21", "1e30"),
        (2, "ABC", "2021-01-01", "1"),
        (3, "ABCD", "1/1/21", "1"),
        (4, None, "x", "1"),
    ]
    rows += [(5, "ABC", "x", "1"), (6, "ABC", "1/2/21", "junk")]
    batch = tables.build_testing(
        table(
            "line_no long, country_code string, report_date string, new_tests string",
            rows,
        )
    )
    report = load_table(batch, workspace).report
    assert [
        report[f"rows_{metric}"]
        for metric in ("read", "rejected", "duplicate", "loaded")
    ] == [6, 3, 1, 2]
    assert report["rejected_by_column"] == {"country_code": 2, "report_date": 1}
    assert report["misfits_by_column"] == {"new_tests": 1}
    assert_rows(
        batch.rejected().select("line_no", "rejected_for"),
        [(3, "country_code"), (4, "country_code"), (5, "report_date")],
    )


def test_load_warns_when_existing_rows_violate_constraints(table, workspace):
    existing_df = table(
        "country_code string, country_name string", [("ABC", "A"), ("ABC", None)]
    )
    workspace.warehouse.write_table(existing_df, tables.COUNTRIES, "fail")
    report = load_epidemic({}, workspace)
    assert report["status"] == "completed_with_warnings"
    assert (
        report["tables"][0]["incomplete_rows"],
        report["tables"][0]["repeated_keys"],
    ) == (1, 1)


def test_build_countries_requires_name_column(table):
    with pytest.raises(ValueError, match="no column for country_name"):
        tables.build_countries(table("line_no long, iso_code string", []))


def test_case_series_aggregates_provinces_by_country(table, workspace):
    series_df = table(
        "line_no long, `Province/State` string, `Country/Region` string, `1/22/20` int, `1/23/20` string",
        [
            (1, "North", "Canada", 1, "2"),
            (2, "South", "Canada", 10, "n/a"),
            (3, "North", "Canada", 7, "7"),
            (4, None, "Atlantis", 1, "1"),
        ],
    )
    result = load_case_series(series_df, workspace, metric="deaths", sum_provinces=True)
    assert (result.report["rows_read"], result.report["rows_rejected"]) == (4, 1)
    assert_rows(
        result.rows.select("country_code", "report_date", "deaths"),
        [("CAN", date(2020, 1, 22), 11), ("CAN", date(2020, 1, 23), 2)],
    )


def test_epidemic_job_resumes_from_processed_data(inbox, workspace, command):
    input_dir = inbox(
        {
            "case_reports.csv": "Country,Date,Confirmed,Deaths\nPeru,1/1/21,10,20\nPeru,1/2/21,20,5\n"
        }
    )
    with pytest.raises(MissingInput, match="run the transform stage first"):
        run_epidemic(input_dir, workspace, skip_transform=True)
    assert command("epidemic", "--input", input_dir, "--skip-load")[1]["load"] == {
        "status": "skipped"
    }
    loaded_counts = [
        run_epidemic(input_dir, workspace, skip_transform=True)["load"]["rows_loaded"]
        for _ in range(2)
    ]
    assert loaded_counts == [2, 0]
    cases_df = workspace.warehouse.read("covid_cases").select(
        "country_code", "deaths", "mortality_rate", "doubling_time"
    )
    assert_rows(
        cases_df,
        [("PER", 10, Decimal(1), None), ("PER", 5, Decimal("0.25"), Decimal(1))],
    )


def test_append_delivery_inserts_only_new_keys(table, workspace):
    first_df = table(REPORT_SCHEMA, [(5, "A", "AAA", "1/1/21", 1, None)])
    second_df = table(
        REPORT_SCHEMA,
        [
            (1, "A", "AAA", "1/1/21", 9, None),
            (2, "A", "AAA", "1/2/21", 2, None),
            (3, "A", None, "1/3/21", 3, None),
        ],
    )
    append_delivery(first_df, 1, workspace)
    assert append_delivery(second_df, 2, workspace).report == {
        "rows_appended": 1,
        "rows_skipped": 1,
        "rows_rejected": 1,
    }
    rerun = append_delivery(second_df, 2, workspace)
    assert rerun.report["rows_appended"] == 0
    assert_rows(rerun.rows.select("confirmed_cases", "delivery_no"), [(1, 1), (2, 2)])


def test_merge_revisions_is_idempotent_and_order_independent(spark, table, tmp_path):
    old_ts = datetime(2021, 1, 5)
    new_ts = datetime(2021, 2, 5)
    first_df = table(
        REPORT_SCHEMA,
        [
            (1, "A", None, "1/1/21", 1, old_ts),
            (9, "A", None, "1/2/21", 2, old_ts),
            (3, None, None, "1/1/21", 3, old_ts),
        ],
    )
    second_df = table(
        REPORT_SCHEMA,
        [
            (2, "A", None, "2021-01-01", None, new_ts),
            (10, "A", None, "1/2/21", 5, None),
            (4, "B", None, "1/1/21", 6, None),
        ],
    )
    forward_workspace = Workspace(spark, str(tmp_path / "forwards"))
    reverse_workspace = Workspace(spark, str(tmp_path / "backwards"))
    results = [
        merge_revisions(batch_df, forward_workspace)
        for batch_df in (first_df, second_df, second_df)
    ]
    assert [tuple(result.report.values()) for result in results] == [
        (2, 0, 1),
        (1, 1, 0),
        (0, 0, 0),
    ]
    assert_rows(
        results[-1].rows.select("line_no", "confirmed"), [(2, None), (9, 2), (4, 6)]
    )
    merge_revisions(second_df, reverse_workspace)
    assert collect_sorted_rows(
        merge_revisions(first_df, reverse_workspace).rows
    ) == collect_sorted_rows(results[-1].rows)


def test_track_id_assignment_is_incremental_and_idempotent(table, workspace):
    first_df = table(
        CHART_SCHEMA,
        [(7, "c", "1/4/20", 1, "B", "X"), (8, "c", "1/4/20", 2, "A", "X ft. Y")],
    )
    second_df = table(
        CHART_SCHEMA,
        [(1, "c", "1/11/20", 1, "A", "X"), (2, "c", "1/11/20", 2, "C", "X")],
    )
    for load_no, batch_df in ((1, first_df), (2, second_df), (3, second_df)):
        tracks_df = assign_track_ids(batch_df, load_no, workspace).rows
    assert_rows(tracks_df, [(1, "B", "X", 1), (2, "A", "X", 1), (3, "C", "X", 2)])
