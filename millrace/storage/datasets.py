"""CSV, JSON and Parquet datasets that round-trip without loss.

A dataset is a named folder of standard part files plus a manifest with its format and schema. The manifest is
written last, so a folder without one is an incomplete write and is treated as missing.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from millrace.functions.names import quote_identifiers
from millrace.storage import paths
from millrace.storage.small_files import write_partitioned_csv
from millrace.storage.summary import ObservedMetrics, WriteSummary

MANIFEST = "_dataset.json"

_ISO_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": False, "lineSep": "\n"},
    "csv": {
        **_ISO_TIMESTAMP_OPTIONS,
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# Multiline CSV is not splittable on read, so keep the files small.
_CSV_ROWS_PER_FILE = 1_000_000
# On local disk Hadoop adds a checksum file per data file, which is a third of the cost of writing a small partition.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class MissingInput(FileNotFoundError):
    """Raised when a stage's required input does not exist."""


@dataclass(frozen=True)
class Dataset:
    """A file-based dataset stored at `<parent>/<name>`."""

    spark: SparkSession
    parent: str
    name: str

    def __post_init__(self) -> None:
        if not self.name.strip(".") or "/" in self.name:
            raise ValueError(f"{self.name!r} is not a dataset name")

    @property
    def path(self) -> str:
        """The path of the dataset folder."""
        return paths.join(self.parent, self.name)

    def exists(self) -> bool:
        """Return whether the dataset has been completely written."""
        return paths.is_folder(self.spark, self.path) and paths.exists(
            self.spark, paths.join(self.path, MANIFEST)
        )

    def write(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        sep: str = ",",
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> WriteSummary:
        """Write `df`, overwriting any previous version. Raise if the path exists but was not created as a dataset.

        CSV has a header and encodes null as an empty field and the empty string as "". JSON is newline-delimited.
        Both use ISO 8601 dates and timestamps. `compression` is a codec that Spark supports for the format.
        """
        if file_format not in _FORMAT_OPTIONS:
            raise ValueError(
                f"file_format must be one of {sorted(_FORMAT_OPTIONS)}, not {file_format!r}"
            )
        start_time = time.perf_counter()
        options = _FORMAT_OPTIONS[file_format] | (
            {"compression": compression} if compression else {}
        )
        if file_format == "csv":
            options |= {"sep": sep, "maxRecordsPerFile": _CSV_ROWS_PER_FILE}
        is_uncompressed_csv = file_format == "csv" and not compression
        if (
            is_uncompressed_csv
            and len(partition_by) == 1
            and self._tasks_can_place(df, *partition_by)
        ):
            row_count = self._save_per_key(df, options, *partition_by)
        else:
            row_count = self._save(df, file_format, options, partition_by)
        manifest = {
            "format": file_format,
            "options": options,
            "schema": df.schema.jsonValue(),
            "rows": row_count,
        }
        paths.write_text_atomically(
            self.spark, paths.join(self.path, MANIFEST), json.dumps(manifest)
        )
        return WriteSummary.success(start_time, row_count)

    def read(self) -> DataFrame:
        """Read the dataset using the schema it was written with."""
        manifest = self._manifest()
        schema = StructType.fromJson(manifest["schema"])
        reader = (
            self.spark.read.format(manifest["format"])
            .schema(schema)
            .options(**manifest["options"])
        )
        if manifest["format"] == "csv":
            # An unquoted empty field is always null. A unique nullValue sentinel stops "" from being read as null too.
            reader = reader.option("nullValue", uuid.uuid4().hex)
        return (
            reader.option("mode", "FAILFAST")
            .load(self.path)
            .selectExpr(*quote_identifiers(schema.names))
        )

    def _save(
        self,
        df: DataFrame,
        file_format: str,
        options: Mapping,
        partition_by: Sequence[str],
    ) -> int:
        metrics = ObservedMetrics(df)
        writer = (
            metrics.frame.write.format(file_format)
            .options(**options)
            .mode(self._save_mode())
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by).options(**_NO_CHECKSUM_OPTIONS)
        writer.save(self.path)
        return metrics.read()["rows"]

    def _tasks_can_place(self, df: DataFrame, key: str) -> bool:
        """Return whether the path is on a mounted file system and the partition folder names need no escaping."""
        is_path_safe = (
            key.isidentifier()
            and key in df.columns
            and isinstance(df.schema[key].dataType, IntegralType)
        )
        return is_path_safe and paths.qualify_path(self.spark, self.path).startswith(
            "file:"
        )

    def _save_per_key(self, df: DataFrame, options: Mapping, key: str) -> int:
        """Create or overwrite the folder with Spark's writer, then write partition files directly from the tasks."""
        self._save(
            df.limit(0),
            "csv",
            {**options, "mapreduce.fileoutputcommitter.marksuccessfuljobs": False},
            [key],
        )
        fs, hadoop_path = paths.resolve_hadoop_path(self.spark, self.path)
        row_count = write_partitioned_csv(
            df, fs.makeQualified(hadoop_path).toUri().getPath(), key, options
        )
        paths.write_text(self.spark, paths.join(self.path, "_SUCCESS"), "")
        return row_count

    def _manifest(self) -> dict:
        if not self.exists():
            raise MissingInput(
                f"Dataset '{self.name}' is missing from {self.parent}; run the stage that writes it"
            )
        return json.loads(paths.read_text(self.spark, paths.join(self.path, MANIFEST)))

    def _save_mode(self) -> str:
        """Return the save mode, allowing overwrite only if a sibling marker file shows this class created the folder."""
        marker_path = paths.join(self.parent, f".{self.name}.dataset")
        if paths.exists(self.spark, marker_path):
            return "overwrite"
        if paths.exists(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} exists and was not written as a dataset; choose another name"
            )
        paths.write_text(self.spark, marker_path, "")
        return "errorifexists"


def write_csv(df: DataFrame, folder: str, name: str, sep: str = ",") -> WriteSummary:
    """Write `df` as the CSV dataset `name` under `folder`."""
    return Dataset(df.sparkSession, folder, name).write(df, "csv", sep)


def write_json(df: DataFrame, folder: str, name: str) -> WriteSummary:
    """Write `df` as the JSON dataset `name` under `folder`."""
    return Dataset(df.sparkSession, folder, name).write(df, "json")
