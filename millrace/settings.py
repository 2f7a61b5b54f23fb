"""Job settings and their defaults. A TOML file can override any of them."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from datetime import date
from pathlib import Path

CHOICES = {
    "fill_strategy": ("interpolate", "mean", "median", "mode", "drop"),
    "outlier_method": ("tukey", "zscore", "isolation_forest", "none"),
    "handoff_format": ("parquet", "csv", "json"),
    "export_compression": ("gzip", "none"),
    "load_mode": ("append", "replace", "fail"),
}


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    steps: transform steps, in order.
    fill_strategy: strategy for handling missing values.
    sparse_threshold: columns with a null fraction above this value are dropped.
    outlier_method: method for handling outliers in numeric columns.
    forest_trees, forest_sample_rows: number of isolation forest trees, and rows sampled to choose each tree's splits.
    forest_threshold: anomaly score above which a row is an outlier. Inliers score about 0.5 or less.
    features: epidemic features to derive. New cases and moving averages are always derived.
    match_threshold: minimum similarity score, out of 100, for a fuzzy match.
    first_chart_day, last_chart_day: date range in which a chart is expected every Saturday.
    handoff_format: file format for intermediate data between the stages of an end-to-end run.
    export_compression: compression codec for the CSV export of the wide music dataset.
    load_mode: whether the epidemic load appends new facts, overwrites stored ones, or fails if the tables exist.
    """

    steps: tuple[str, ...] = ("cleaner", "feature_engineer", "validator")
    fill_strategy: str = "interpolate"
    sparse_threshold: float = 0.5
    outlier_method: str = "tukey"
    forest_trees: int = 100
    forest_sample_rows: int = 256
    forest_threshold: float = 0.55
    features: tuple[str, ...] = (
        "cases_per_million",
        "deaths_per_million",
        "mortality_rate",
        "recovery_rate",
        "doubling_time",
    )
    match_threshold: float = 85
    first_chart_day: date = date(2015, 1, 1)
    last_chart_day: date = date(2025, 1, 1)
    handoff_format: str = "parquet"
    load_mode: str = "append"
    export_compression: str = "gzip"

    def __post_init__(self) -> None:
        for name, allowed in CHOICES.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )
        if not 0 <= self.sparse_threshold <= 1:
            raise ValueError("sparse_threshold must lie between 0 and 1")
        if (
            self.forest_trees < 1
            or self.forest_sample_rows < 2
            or not 0.5 <= self.forest_threshold < 1
        ):
            raise ValueError(
                "A forest needs a tree, two sample rows and a threshold from 0.5 to below 1"
            )
        if not 0 < self.match_threshold <= 100:
            raise ValueError("match_threshold must be above 0 and at most 100")

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file whose top-level keys override the defaults. Unknown keys raise ValueError."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = sorted(set(overrides) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"Unknown settings in {path}: {unknown_keys}")
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )
