"""Job output layout: processed datasets, published files, tables, quarantined records and reports."""

from __future__ import annotations

import dataclasses
import json
import logging
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import SparkSession

from millrace.storage import paths
from millrace.storage.datasets import Dataset
from millrace.storage.scratch import create_scratch_folder
from millrace.storage.warehouse import Warehouse

log = logging.getLogger("millrace")


class Workspace:
    """The root folder for job output. `root` defaults to a scratch folder that is deleted on application exit."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = paths.qualify_path(
            spark, root or create_scratch_folder(spark, "workspace")
        )
        self._database = database

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return paths.join(self.root, *parts)

    def processed(self, name: str) -> Dataset:
        """Return an intermediate dataset passed between pipeline stages."""
        return Dataset(self.spark, self.path("processed"), name)

    def output(self, name: str) -> Dataset:
        """Return a dataset published for downstream systems."""
        return Dataset(self.spark, self.path("output"), name)

    def quarantine(self, name: str) -> Dataset:
        """Return a dataset of rejected input with the rejection reasons."""
        return Dataset(self.spark, self.path("quarantine"), name)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse that holds this workspace's tables."""
        return Warehouse(self.spark, self.path("tables"), self._database)

    def report(self, job: str, metrics: Mapping[str, object]) -> dict:
        """Log a job's metrics, write them to `reports/<job>.json` and return them as JSON-compatible values."""
        report_json = json.dumps(metrics, indent=2, default=_to_serializable)
        paths.write_text(
            self.spark, self.path("reports", f"{job}.json"), report_json + "\n"
        )
        report = json.loads(report_json)
        log.info("%s: %s", job, json.dumps(report))
        return report

    def read_report(self, job: str) -> dict:
        """Read the metrics from a job's latest report."""
        return json.loads(
            paths.read_text(self.spark, self.path("reports", f"{job}.json"))
        )


def _to_serializable(value: object) -> object:
    return dataclasses.asdict(value) if dataclasses.is_dataclass(value) else str(value)
