"""Row counts and other metrics collected during a write to avoid a second scan."""

from __future__ import annotations

import time
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ObservedMetrics:
    """Aggregate metrics collected by an `Observation` during the first action on `frame`.

    Attach the observation after the last shuffle in a plan: Spark counts each task in the final stage exactly once,
    regardless of retries.
    """

    def __init__(self, df: DataFrame, **aggregates: Column) -> None:
        self._rows = df
        self._aggregates = [
            column.alias(name)
            for name, column in {"rows": F.count("*"), **aggregates}.items()
        ]
        self._observation = Observation()
        self.frame = df.observe(self._observation, *self._aggregates)

    def read(self) -> dict[str, int]:
        """Return `rows` and the other metrics, which are 0 for empty input.

        Call this after the action has run and while its input is still available.
        """
        try:
            metrics = self._observation.get
        except Py4JJavaError as error:
            if "toPyRow" not in str(error):
                raise
            metrics = None
        # The observation is empty when Spark optimizes away the observed plan, so fall back to aggregating directly.
        metrics = metrics or self._rows.agg(*self._aggregates).first().asDict()
        return {name: value or 0 for name, value in metrics.items()}


@dataclass(frozen=True)
class WriteSummary:
    """The status of a write ('success', 'skipped' or 'failed'), with its row count, duration and throughput."""

    status: str
    rows: int = 0
    seconds: float = 0.0
    rows_per_second: float = 0.0
    error: str | None = None

    @classmethod
    def success(cls, start_time: float, rows: int = 0) -> WriteSummary:
        """Summarize a write that just completed. `start_time` is a `time.perf_counter` value."""
        seconds = time.perf_counter() - start_time
        return cls("success", rows, seconds, rows / seconds if seconds else 0.0)

    @classmethod
    def refused(cls, reason: str) -> WriteSummary:
        """Return a 'failed' summary for a write that was rejected before making any changes."""
        return cls("failed", error=reason)
