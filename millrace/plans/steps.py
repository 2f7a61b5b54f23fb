"""Apply named transform steps in a configurable order to a table or to each of several input files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from millrace.operators.cleaning import clean
from millrace.operators.columns import coerce_date
from millrace.operators.features import engineer_features
from millrace.operators.inference import infer_types
from millrace.operators.profiling import compare_profiles
from millrace.operators.roles import CaseColumns
from millrace.operators.validation import correct_cases, build_validation_report
from millrace.plans.results import JobResult, format_error, overall_status
from millrace.settings import Settings
from millrace.sources.files import read_any, stem, suffix
from millrace.storage.scratch import materialize, scratch_scope
from millrace.storage.summary import ObservedMetrics
from millrace.storage.workspace import Workspace

log = logging.getLogger("millrace")


@dataclass(frozen=True)
class StepOutput:
    """A step's output rows, row count and report details.

    row_count: None if the step preserved its input rows and they have not been counted.
    without_features: the output without derived features, if the step only added features.
    rows_given: the input row count, if the step computed it.
    all_short: whether each area's series is known to fit in a single task.
    """

    rows: DataFrame
    row_count: int | None
    details: Mapping[str, object] = field(default_factory=dict)
    without_features: DataFrame | None = None
    rows_given: int | None = None
    all_short: bool = False


@dataclass(frozen=True)
class StepReport:
    """The status, row counts and details of one executed step."""

    step_no: int
    step_name: str
    status: str
    rows_in: int
    rows_out: int
    details: Mapping[str, object] = field(default_factory=dict)
    error: str | None = None


class Steps:
    """Registry of named steps: the built-in 'cleaner', 'feature_engineer' and 'validator', plus custom steps."""

    def __init__(self, settings: Settings = Settings()) -> None:
        self.settings = settings
        self._steps: dict[str, Callable[[StepOutput], StepOutput]] = {
            "cleaner": self._clean,
            "feature_engineer": self._engineer,
            "validator": self._validate,
        }

    def register(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Register a custom DataFrame-to-DataFrame transform as a step.

        Its output is materialized eagerly, so errors are attributed to this step rather than a later one.
        """

        def run_step(upstream: StepOutput) -> StepOutput:
            observed = ObservedMetrics(transform(upstream.rows))
            return StepOutput(
                materialize(observed.frame, "step"), observed.read()["rows"]
            )

        self._steps[name] = run_step

    def check(self, order: Sequence[str]) -> None:
        """Raise a ValueError if any name is not a registered step."""
        unknown = [name for name in order if name not in self._steps]
        if unknown:
            raise ValueError(
                f"Unknown steps {unknown}; available are {sorted(self._steps)}"
            )

    def run(
        self, df: DataFrame, order: Sequence[str] | None = None
    ) -> tuple[DataFrame, list[StepReport]]:
        """Apply the steps in order. A failed step is reported and passes its input through unchanged."""
        order = self.settings.steps if order is None else order
        self.check(order)
        current, reports = StepOutput(df, None), []
        for step_no, name in enumerate(order, start=1):
            rows_in, error = current.row_count, None
            try:
                current = self._steps[name](current)
            except Exception as exc:
                log.warning("Step %s failed: %s", name, error := format_error(exc))
                current = replace(current, details={})
            if rows_in is None:
                rows_in = (
                    df.count() if current.rows_given is None else current.rows_given
                )
            if current.row_count is None:
                current = replace(current, row_count=rows_in)
            status = "failed" if error else "success"
            reports.append(
                StepReport(
                    step_no,
                    name,
                    status,
                    rows_in,
                    current.row_count,
                    current.details,
                    error,
                )
            )
        return current.rows, reports

    def _clean(self, upstream: StepOutput) -> StepOutput:
        columns = CaseColumns.detect(upstream.rows)
        cleaned = clean(upstream.rows, columns.area, columns.date, self.settings)
        size_stats = {
            "rows_given": cleaned.series.measured_rows,
            "all_short": not cleaned.series.is_cut,
        }
        return StepOutput(
            cleaned.rows, cleaned.row_count, cleaned.details, **size_stats
        )

    def _engineer(self, upstream: StepOutput) -> StepOutput:
        columns = CaseColumns.detect(upstream.rows)
        dated_df = coerce_date(upstream.rows, [columns.date])
        size_stats = {"all_short": upstream.all_short, "row_count": upstream.row_count}
        features_df = engineer_features(
            dated_df, self.settings.features, columns, **size_stats
        )
        feature_names = [
            name for name in features_df.columns if name not in dated_df.columns
        ]
        return StepOutput(
            features_df,
            upstream.row_count,
            {"features": feature_names},
            without_features=dated_df,
        )

    def _validate(self, upstream: StepOutput) -> StepOutput:
        # Features only repeat the issues in their inputs, and excluding them avoids evaluating their window functions.
        issues = build_validation_report(
            upstream.rows
            if upstream.without_features is None
            else upstream.without_features
        )
        return StepOutput(
            correct_cases(upstream.rows),
            upstream.row_count,
            {"issues": dict(issues.collect())},
        )


def transform_table(
    df: DataFrame,
    name: str,
    workspace: Workspace,
    steps: Steps | None = None,
    order: Sequence[str] | None = None,
    file_format: str = "csv",
) -> JobResult:
    """Run the steps on a table and write the result to the processed folder as `transformed_<name>`."""
    dataset = workspace.processed(f"transformed_{name}")
    with scratch_scope(workspace.spark):
        transformed_df, step_reports = (steps or Steps()).run(df, order)
        write_result = dataset.write(transformed_df, file_format)
    report = {
        "status": (
            "success"
            if all(step.status == "success" for step in step_reports)
            else "partial_success"
        ),
        "output": dataset.path,
        "rows_written": write_result.rows,
        "steps": step_reports,
    }
    return JobResult(dataset.read(), workspace.report(dataset.name, report))


def transform_files(
    inputs: Sequence[str],
    workspace: Workspace,
    steps: Steps | None = None,
    order: Sequence[str] | None = None,
    file_format: str = "csv",
) -> dict:
    """Transform each input independently, and report per-input results, before/after profiles and overall totals.

    Each input runs as a separate Spark job, which suits a few large inputs. An input that cannot be read is reported
    and does not stop the others.
    """
    steps = steps or Steps()
    steps.check(steps.settings.steps if order is None else order)
    stems = [stem(path) for path in inputs]
    file_reports = []
    for path, name in zip(inputs, stems):
        try:
            with scratch_scope(workspace.spark):
                df = read_any(workspace.spark, path)
                df = df if suffix(path) in ("parquet", "") else infer_types(df)
                unique_name = (
                    name
                    if stems.count(name) == 1
                    else f"{name}_{len(file_reports) + 1}"
                )
                result = transform_table(
                    df, unique_name, workspace, steps, order, file_format
                )
                file_reports.append(
                    {
                        "input": path,
                        **result.report,
                        **compare_profiles(df, result.rows).first().asDict(),
                    }
                )
        except Exception as error:
            log.warning("Input %s failed: %s", path, format_error(error))
            file_reports.append(
                {"input": path, "status": "failed", "error": format_error(error)}
            )
    totals = {
        metric: sum(report.get(metric, 0) for report in file_reports)
        for metric in ("rows_before", "rows_after")
    }
    status = overall_status(report["status"] for report in file_reports)
    return workspace.report(
        "transform", {"status": status, **totals, "files": file_reports}
    )
