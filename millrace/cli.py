"""The command line. Each command prints its report as JSON and exits with 1 if any part of it failed."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import ingest
from millrace.plans.epidemic import tables as epidemic_tables
from millrace.plans.epidemic.deliveries import append_delivery, merge_revisions
from millrace.plans.epidemic.files import transform_landed_cases
from millrace.plans.epidemic.job import load_epidemic, read_country_codes, run_epidemic
from millrace.plans.music import fetching, stages
from millrace.plans.music import tables as music_tables
from millrace.plans.music.backfill import ChartHistory
from millrace.plans.music.job import STAGES, run_music
from millrace.plans.results import has_failures
from millrace.plans.steps import Steps, transform_files
from millrace.queries import (
    cleaning,
    drills,
    epidemic,
    exports,
    landed,
    matching,
    music,
    quality,
    streams,
)
from millrace.session import build_session
from millrace.settings import CHOICES, Settings
from millrace.sources.feeds import find_feed, read_feed, stream_feed
from millrace.sources.files import discover_inputs, read_any
from millrace.sources.formats import MalformedInput
from millrace.sources.landed import read_landed_folder
from millrace.storage.database import SAVE_MODES, Database, DatabaseUnreachable
from millrace.storage.datasets import MissingInput
from millrace.storage.workspace import Workspace
from millrace.streaming.cases import CaseTrends, LatestCases, ValidationCounts
from millrace.streaming.charts import CleanCharts, MatchedTracks
from millrace.streaming.landed import LandedCases

TABLES = {
    spec.name: spec
    for spec in (*epidemic_tables.TABLES, *music_tables.TABLES, *ingest.TABLES)
}
STREAMS = {
    job.name: job
    for job in (
        CleanCharts,
        MatchedTracks,
        LatestCases,
        CaseTrends,
        ValidationCounts,
        LandedCases,
    )
}
LANDED_JOBS = {
    "check": ingest.check_files,
    "cases": ingest.ingest_cases,
    "series": ingest.ingest_series,
    "charts": ingest.ingest_charts,
}
QUERIES = {
    name: function
    for module in (
        epidemic,
        music,
        matching,
        cleaning,
        quality,
        landed,
        exports,
        streams,
        drills,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and name[0] != "_"
    and function.__annotations__["return"] == "DataFrame"
}
FORMATS = ("csv", "json", "parquet")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    settings = Settings.from_toml(options.settings) if options.settings else Settings()
    workspace = Workspace(
        spark or build_session(options.master), options.output, options.database
    )
    try:
        report = options.run(options, workspace, settings)
    except (MissingInput, MalformedInput, DatabaseUnreachable) as error:
        report = {"status": "failed", "error": str(error)}
    print(json.dumps(report, indent=2))
    return int(has_failures(report))


def _transform(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """Clean, derive features and validate each input file on its own."""
    inputs = options.file or discover_inputs(workspace.spark, options.input)
    return transform_files(
        inputs, workspace, Steps(settings), options.steps, options.format
    )


def _epidemic(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """Transform the case reports and load the four epidemic tables."""
    return run_epidemic(
        options.input, workspace, settings, options.skip_transform, options.skip_load
    )


def _load(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """Load the epidemic tables from files as they are, routed by name unless --table says otherwise."""
    codes = read_country_codes(workspace.spark, options.input)
    mode = options.mode or settings.load_mode
    overrides = {
        table: [path for name, path in options.table if name == table]
        for table, _ in options.table
    }
    return load_epidemic(
        options.input,
        workspace,
        codes,
        options.create_tables,
        options.check,
        mode,
        overrides,
    )


def _deliver(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """Take in one delivery of case reports: merge its revisions, or with --append add only its new days."""
    reports = read_any(workspace.spark, options.input)
    if options.append is None:
        return merge_revisions(reports, workspace).report
    return append_delivery(reports, options.append, workspace).report


def _music(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """Transform, enrich, export and load the music feeds."""
    chosen = (
        options.skip_enrich,
        options.skip_export,
        options.start_at,
        options.stop_after,
    )
    return run_music(options.input, workspace, settings, *chosen)


def _backfill(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """Load chart history in chunks of weeks, going on where the last run stopped."""
    charts = stages.transformed_charts(
        read_feed(workspace.spark, options.input, "chart_rows")
    )
    entries = music_tables.build_chart_entries(charts).rows()
    return (
        ChartHistory(workspace, settings)
        .load(entries, options.fresh, options.max_chunks)
        .report
    )


def _outstanding(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """List the chart weeks and track lookups that still have to be fetched."""
    charts = read_feed(workspace.spark, options.input, "chart_rows")
    lookups = read_feed(workspace.spark, options.input, "track_lookups")
    return {
        "weeks": fetching.list_missing_weeks(charts, workspace, settings).report,
        "tracks": fetching.list_track_lookups(charts, lookups, workspace).report,
    }


def _landed(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """Check, ingest or transform downloads: the feed landed_files, or else the files in a folder per feed."""
    spark = workspace.spark
    has_table = find_feed(spark, options.input, "landed_files")
    files = (
        read_feed(spark, options.input, "landed_files")
        if has_table
        else read_landed_folder(spark, options.input)
    )
    if options.job == "transform":
        return transform_landed_cases(files, workspace, settings).report
    return LANDED_JOBS[options.job](files, workspace).report


def _stream(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """Bring a table up to date with its feed, or with --every keep it so."""
    spark = workspace.spark
    kind = STREAMS[options.job]
    needs = (
        [read_feed(spark, options.input, "audio_catalog"), settings]
        if kind is MatchedTracks
        else []
    )
    job = kind(workspace, *needs)
    job.start(
        stream_feed(spark, options.input, job.feed), options.every
    ).awaitTermination()
    return {
        "status": "success",
        "table": job.folder,
        "batches": job.table.next_batch_no(),
    }


def _query(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """Run one of the ready-made queries on the raw feeds and publish its result under its name."""
    query = QUERIES[options.name]
    offered = {"out_dir": workspace.root, "settings": settings}
    taken = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(query).parameters
    }
    return _publish_result(
        query(workspace.spark, options.input, **taken), options, workspace
    )


def _sql(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """Answer a SQL text over the stored tables and publish the result."""
    workspace.warehouse.adopt(TABLES.values())
    return _publish_result(
        workspace.warehouse.run_sql(options.text, dict(options.param)),
        options,
        workspace,
    )


def _publish_result(rows: DataFrame, options: Namespace, workspace: Workspace) -> dict:
    result = workspace.output(options.name)
    return {
        **asdict(result.write(rows, options.format, options.sep)),
        "output": result.path,
    }


def _tables(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """Describe the stored tables."""
    workspace.warehouse.adopt(TABLES.values())
    columns = [
        row.asDict()
        for row in workspace.warehouse.table_info(list(TABLES))
        .filter("table_exists")
        .collect()
    ]
    return {
        "missing_tables": workspace.warehouse.missing_tables(TABLES),
        "columns": columns,
    }


def _publish(options: Namespace, workspace: Workspace, settings: Settings) -> dict:
    """Copy a stored table to the relational database named by MILLRACE_JDBC_URL or spark.millrace.jdbc.url."""
    workspace.warehouse.adopt([TABLES[options.table]])
    database = Database.from_settings(workspace.spark)
    return asdict(
        database.write_table(
            workspace.warehouse.read(options.table), TABLES[options.table], options.mode
        )
    )


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, reads_input: bool = True, epilog: str | None = None
    ) -> Callable:
        sub = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=run)
        if reads_input:
            sub.add_argument("--input", required=True, help="where the raw data lies")
        sub.add_argument("--output", required=True, help="the workspace folder")
        sub.add_argument("--settings", help="a TOML file of settings")
        sub.add_argument(
            "--database",
            help="catalog database for the tables; by default named after the workspace",
        )
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        sub.add_argument("--verbose", action="store_true", help="log every report")
        return sub.add_argument

    option = command(_transform)
    option(
        "--file",
        action="append",
        help="transform this file instead of all in --input; repeatable",
    )
    option(
        "--steps",
        type=lambda text: text.split(","),
        help="comma-separated step names, in order",
    )
    option("--format", choices=FORMATS, default="csv")

    option = command(_epidemic)
    option(
        "--skip-transform",
        action="store_true",
        help="load the cases that an earlier run transformed",
    )
    option("--skip-load", action="store_true")

    option = command(_load)
    option(
        "--table", type=_assignment, action="append", default=[], metavar="TABLE=PATH"
    )
    option(
        "--mode", choices=CHOICES["load_mode"], help="by default that of the settings"
    )
    option("--create-tables", action=argparse.BooleanOptionalAction, default=True)
    option(
        "--check",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="check constraints after loading",
    )

    option = command(_deliver)
    option("--append", type=int, metavar="DELIVERY_NO")

    option = command(_music)
    option("--skip-enrich", action="store_true")
    option("--skip-export", action="store_true")
    option("--start-at", choices=STAGES, default=STAGES[0])
    option("--stop-after", choices=STAGES, default=STAGES[-1])

    option = command(_backfill)
    option("--fresh", action="store_true", help="start from an empty table")
    option("--max-chunks", type=int, help="stop after so many chunks")

    command(_outstanding)

    option = command(_landed)
    option("job", choices=[*LANDED_JOBS, "transform"])

    option = command(_stream)
    option("job", choices=STREAMS)
    option("--every", metavar="INTERVAL", help="such as '5 minutes'")

    option = command(
        _query,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
    )
    option(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries listed below"
    )
    option("--format", choices=FORMATS, default="csv")
    option("--sep", default=",")

    option = command(_sql, reads_input=False)
    option("text", help="Spark SQL with :name markers")
    option(
        "--param", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
    )
    option("--name", default="sql_result", help="name of the published dataset")
    option("--format", choices=FORMATS, default="csv")
    option("--sep", default=",")

    command(_tables, reads_input=False)

    option = command(_publish, reads_input=False)
    option("table", choices=TABLES)
    option("--mode", choices=SAVE_MODES, default="replace")
    return parser
