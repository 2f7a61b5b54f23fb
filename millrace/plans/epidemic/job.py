"""The epidemic job: transform raw case reports, then load countries, cases, vaccinations and testing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.delivery import Delivery
from millrace.operators.reshape import METRIC_KEYWORDS
from millrace.plans.epidemic import tables
from millrace.plans.loading import TableLoad, load_tables
from millrace.plans.results import JobResult, overall_status
from millrace.plans.steps import Steps, transform_table
from millrace.settings import Settings
from millrace.sources.feeds import feed_path, find_feed
from millrace.sources.files import discover_inputs, read_any, stem
from millrace.storage import paths
from millrace.storage.datasets import MissingInput
from millrace.storage.schema import TableSpec
from millrace.storage.workspace import Workspace

Inputs = Mapping[str, str | Sequence[str]]
"""Maps each table name to its input path or paths."""

CASE_FEED = "case_reports"
FEEDS = {
    tables.COUNTRIES.name: "country_facts",
    tables.CASES.name: CASE_FEED,
    tables.VACCINATIONS.name: "vaccination_reports",
    tables.TESTING.name: "testing_reports",
}

# File name substrings used to route files to tables. Each file goes to the first matching table.
NAME_HINTS = {
    tables.COUNTRIES.name: ("countries", "country_facts", "population"),
    tables.CASES.name: ("case", *METRIC_KEYWORDS.values()),
    tables.VACCINATIONS.name: ("vaccin",),
    tables.TESTING.name: ("test",),
}
# Maps each load mode to the write modes for (countries table, fact tables).
_WRITE_MODES = {
    "append": ("replace", "append_new"),
    "replace": ("replace", "replace"),
    "fail": ("fail", "fail"),
}


def transform_cases(
    path: str,
    workspace: Workspace,
    settings: Settings = Settings(),
    order: Sequence[str] | None = None,
    file_format: str = "csv",
) -> JobResult:
    """Run the transform stage (by default: clean, derive features, validate) and write to the processed directory."""
    return transform_table(
        read_any(workspace.spark, path),
        CASE_FEED,
        workspace,
        Steps(settings),
        order,
        file_format,
    )


def route_files(inputs: Iterable[str]) -> dict[str, list[str]]:
    """Group input paths by target table, matching file names against `NAME_HINTS`."""
    routes: dict[str, list[str]] = {}
    for path in inputs:
        name = stem(path).lower()
        table = next(
            (
                table
                for table, hints in NAME_HINTS.items()
                if any(hint in name for hint in hints)
            ),
            None,
        )
        if table:
            routes.setdefault(table, []).append(path)
    return routes


def feed_inputs(spark: SparkSession, input_dir: str) -> dict[str, str]:
    """Return the feed path for each table whose feed exists in `input_dir`."""
    return {
        table: path
        for table, feed in FEEDS.items()
        if (path := find_feed(spark, input_dir, feed))
    }


def load_epidemic(
    inputs: Inputs | str,
    workspace: Workspace,
    codes: DataFrame | None = None,
    create_tables: bool = True,
    check: bool = True,
    mode: str = Settings.load_mode,
    overrides: Inputs | None = None,
    correct: Callable[[Delivery], Delivery] | None = None,
) -> dict:
    """Run the load stage from per-table paths or a directory of files routed by name. `overrides` takes precedence.

    Each table loads all of its files, and the report lists any unused directory entries. Countries are replaced
    first. In 'append' mode, only new keys are then added to the fact tables, so reruns are idempotent.
    'replace' overwrites their rows, and 'fail' rejects any table that already exists. `correct` optionally transforms
    the facts before loading. Facts with an unknown country code are stored and reported as orphans.
    """
    spark = workspace.spark
    is_dir = isinstance(inputs, str)
    table_inputs = {
        **(route_files(discover_inputs(spark, inputs)) if is_dir else inputs),
        **(overrides or {}),
    }
    routes = {
        table: [sources] if isinstance(sources, str) else list(sources)
        for table, sources in table_inputs.items()
        if sources
    }
    if unknown := sorted(set(routes) - set(NAME_HINTS)):
        raise ValueError(f"Unknown tables {unknown}; choose from {list(NAME_HINTS)}")
    if mode not in _WRITE_MODES:
        raise ValueError(f"mode must be one of {tuple(_WRITE_MODES)}, not {mode!r}")

    def prepare_delivery(spec: TableSpec) -> Delivery:
        delivery = Delivery.combined(
            [_read_delivery(spark, path, spec, codes) for path in routes[spec.name]]
        )
        return correct(delivery) if correct and spec in tables.FACT_TABLES else delivery

    def build_table_load(spec: TableSpec, write_mode: str) -> TableLoad:
        return TableLoad(
            spec,
            partial(prepare_delivery, spec) if spec.name in routes else None,
            write_mode,
        )

    entries = (
        [name for name in paths.list_folder(spark, inputs) if name[0] not in "._"]
        if is_dir
        else []
    )
    routed_names = {
        paths.base_name(path) for sources in routes.values() for path in sources
    }
    unused = [
        name
        for name in entries
        if name not in routed_names and (codes is None or stem(name) != "country_codes")
    ]
    country_mode, fact_mode = _WRITE_MODES[mode]
    fact_loads = [build_table_load(spec, fact_mode) for spec in tables.FACT_TABLES]
    phases = [[build_table_load(tables.COUNTRIES, country_mode)], fact_loads]
    metadata = {"inputs": routes, "unused_inputs": unused}
    return load_tables(
        phases,
        workspace,
        "epidemic_load",
        create_tables and mode != "fail",
        check,
        metadata,
    )


def read_country_codes(spark: SparkSession, input_dir: str) -> DataFrame | None:
    """Read the country code lookup table from `input_dir`, or return None to fall back to the ISO names."""
    path = find_feed(spark, input_dir, "country_codes")
    return read_any(spark, path, numbered=False) if path else None


def run_epidemic(
    input_dir: str,
    workspace: Workspace,
    settings: Settings = Settings(),
    skip_transform: bool = False,
    skip_load: bool = False,
) -> dict:
    """Run transform and load. Cases load from the processed directory, so `skip_transform` resumes a stopped run."""
    spark = workspace.spark
    stages = {"transform": {"status": "skipped"}, "load": {"status": "skipped"}}
    if not skip_transform:
        raw_path = feed_path(spark, input_dir, CASE_FEED)
        stages["transform"] = transform_cases(
            raw_path, workspace, settings, file_format=settings.handoff_format
        ).report
    if not skip_load:
        transformed = workspace.processed(f"transformed_{CASE_FEED}")
        if not transformed.exists():
            raise MissingInput(
                f"There are no transformed cases at {transformed.path}; run the transform stage first"
            )
        feeds = feed_inputs(spark, input_dir) | {tables.CASES.name: transformed.path}
        codes = read_country_codes(spark, input_dir)
        stages["load"] = load_epidemic(
            input_dir, workspace, codes, mode=settings.load_mode, overrides=feeds
        )
    return workspace.report(
        "epidemic_run",
        {"status": overall_status(s["status"] for s in stages.values()), **stages},
    )


def _read_delivery(
    spark: SparkSession, path: str, spec: TableSpec, codes: DataFrame | None
) -> Delivery:
    name = stem(path).lower()
    metric = next(
        (metric for metric, keyword in METRIC_KEYWORDS.items() if keyword in name),
        "confirmed",
    )
    builders = {
        tables.COUNTRIES.name: tables.build_countries,
        tables.CASES.name: partial(tables.build_cases, metric=metric),
        tables.VACCINATIONS.name: tables.build_vaccinations,
        tables.TESTING.name: tables.build_testing,
    }
    return builders[spec.name](read_any(spark, path), codes)
