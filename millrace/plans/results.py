"""Job result types and status helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

STATUS_WITH_WARNINGS = "completed_with_warnings"

_MAX_ERROR_LENGTH = 2000


@dataclass(frozen=True)
class JobResult:
    """A job's output rows, read back from storage, and its run report."""

    rows: DataFrame
    report: dict


class JobFailed(RuntimeError):
    """Raised when a job continued past a failure, so its output is incomplete or incorrect."""


def require_success(report: Mapping[str, object]) -> None:
    """Raise `JobFailed`, with the report, if any part of the job failed."""
    if has_failures(report):
        raise JobFailed(json.dumps(report, indent=2))


def has_failures(report: Mapping[str, object]) -> bool:
    """Return whether the report indicates a full or partial failure."""
    return report.get("status") in ("failed", "partial_success")


def overall_status(statuses: Iterable[str]) -> str:
    """Return 'success' if no part failed, 'failed' if all did, else 'partial_success'. Skipped parts are ignored.

    A run without failures is 'completed_with_warnings' if any part has that status or if nothing ran.
    """
    executed_statuses = set(statuses) - {"skipped"}
    if executed_statuses <= {"success", STATUS_WITH_WARNINGS}:
        return "success" if executed_statuses == {"success"} else STATUS_WITH_WARNINGS
    return "failed" if executed_statuses == {"failed"} else "partial_success"


def format_error(error: Exception) -> str:
    """Format an exception's type and message, truncated to fit in a report."""
    return f"{type(error).__name__}: {error}"[:_MAX_ERROR_LENGTH]
