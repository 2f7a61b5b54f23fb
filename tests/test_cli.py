"""End-to-end tests for the CLI commands, using small synthetic input files."""

import uuid
from datetime import date
from millrace.streaming.cases import ValidationCounts
from tests.compare import assert_rows

CHARTS_CSV = (
    "line_no,chart_date,rank,title,artist,is_new\n"
    "1,2015-01-03,1,Hum,Ana,True\n"
    "2,chart_date,rank,title,artist,is_new\n"
    "3,2016-01-02,2,Hum,Ana,False\n"
)
TWO_YEAR_CONFIG = "last_chart_day = 2016-06-30\n"


def test_query_runs_named_query_with_settings_file(command, inbox, workspace):
    input_dir = inbox(
        {"chart_rows.csv": CHARTS_CSV, "period.toml": "last_chart_day = 2015-01-17\n"}
    )
    exit_code, report = command(
        "query",
        "chart_week_coverage",
        "--input",
        input_dir,
        "--settings",
        f"{input_dir}/period.toml",
    )
    assert (exit_code, report["rows"]) == (0, 1)
    assert_rows(workspace.output("chart_week_coverage").read(), [("chart", 3, 1, 2)])


def test_load_with_no_create_tables_fails_on_missing_table(command, inbox):
    input_dir = inbox({"tests.csv": "line_no,iso_code,date\n1,NOR,1/2/21\n"})
    exit_code, report = command("load", "--input", input_dir, "--no-create-tables")
    assert exit_code == 1 and "does not exist" in report["tables"][3]["error"]


def test_deliver_merges_or_appends(command, inbox):
    path = (
        inbox(
            {
                "day.csv": "line_no,Country,iso_code,Date,Confirmed\n1,Norway,NOR,1/2/21,7\n"
            }
        )
        + "/day.csv"
    )
    assert command("deliver", "--input", path)[1]["rows_inserted"] == 1
    assert command("deliver", "--input", path, "--append", "1")[1]["rows_appended"] == 1


def test_backfill_resumes_when_table_is_not_in_session_catalog(command, inbox):
    input_dir = inbox({"chart_rows.csv": CHARTS_CSV, "period.toml": TWO_YEAR_CONFIG})

    def run_backfill(*options):
        new_database_args = ("--database", f"session_{uuid.uuid4().hex}")
        _, report = command(
            "backfill",
            "--input",
            input_dir,
            "--settings",
            f"{input_dir}/period.toml",
            *new_database_args,
            *options,
        )
        return report["run_no"], report["chunks_stored"], report["rows_loaded"]

    assert [
        run_backfill("--max-chunks", "1"),
        run_backfill(),
        run_backfill("--fresh"),
    ] == [(1, [1], 1), (2, [2], 1), (1, [1, 2], 2)]


def test_outstanding_lists_weeks_and_tracks(command, inbox):
    lookups_csv = "line_no,title,artist,radio_found\n1,Hum,Ana,false\n"
    _, report = command(
        "outstanding",
        "--input",
        inbox({"chart_rows.csv": CHARTS_CSV, "track_lookups.csv": lookups_csv}),
    )
    assert (report["weeks"]["weeks_failed"], report["tracks"]["not_found"]) == (520, 1)


def test_landed_validates_and_ingests_landing_directory(command, inbox):
    input_dir = inbox(
        {
            "cases/a.csv": "Country,Date,Confirmed\nA,1/1/21,5\n",
            "cases/b.csv": "Country\n",
            "cases/c.csv": "",
        }
    )
    (feed_report,) = command("landed", "check", "--input", input_dir)[1]["feeds"]
    assert (feed_report["feed"], feed_report["files"], feed_report["valid_files"]) == (
        "cases",
        3,
        1,
    )
    assert command("landed", "cases", "--input", input_dir)[1] == {
        "status": "success",
        "rows_loaded": 1,
        "quarantined": 2,
    }


def test_stream_processes_all_available_input(command, feeds, workspace, duck):
    exit_code, report = command("stream", "validation_counts", "--input", feeds)
    assert (exit_code, report["batches"]) == (0, 1)
    total_df = ValidationCounts(workspace).read().selectExpr("sum(reports)")
    assert_rows(total_df, duck.sql("SELECT count(*) FROM case_reports").fetchall())
