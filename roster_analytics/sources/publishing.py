"""Publish output tables with their profiles, and reuse completed tables when a job restarts."""

import hashlib
import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roster_analytics.operators.concurrency import run_concurrently
from roster_analytics.sources import filesystem, scratch
from roster_analytics.sources.tables import table_path

logger = logging.getLogger(__name__)

PROFILE_FILE = "_profile.json"
METRICS_FILE = "_metrics.json"
PREVIEW_ROWS = 5
# String columns that contain entire responses or pages.
_DOCUMENT_COLUMNS = ("body", "html")


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


class Publisher:
    """Writes named Parquet tables to one output folder, replacing previous output.

    Each table gets a `_profile.json` sidecar file with its row count, schema and a preview.
    With a `run_key`, a table already completed with the same key and schema is reused instead of
    recomputed, which lets an interrupted job resume.

    A table is written under `_staged` and promoted only once its data and profile are complete,
    so a failed write leaves the previous version intact. Promotion takes two renames; if a run is
    interrupted between them, the next run completes it. The previous version moves to
    `_superseded`, where cleanup is left to a retention policy.

    Only previously published output, tracked by an empty `_published/<name>` marker, is replaced.
    Any other data at the target path, such as an input table, raises an error.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, run_key: str | None = None
    ):
        self.spark = spark
        self.folder = scratch.resolve_output_folder(spark, folder)
        self.run_key = run_key

    def publish(self, name: str, table: DataFrame) -> DataFrame:
        """Write `table` unless it is already complete for this run key, then read it back."""
        self._switch(name)
        if self._is_finished(name, table):
            logger.info("%s: reusing the finished table", name)
        else:
            self._claim(name)
            self._stage(name, table)
            self._switch(name)
        return self.spark.read.schema(table.schema).parquet(
            table_path(self.folder, name)
        )

    def publish_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Publish independent tables concurrently and return them in input order."""
        writes = (partial(self.publish, name, table) for name, table in tables.items())
        return run_concurrently(self.spark, *writes)

    def record_metrics(self, name: str, metrics: Mapping[str, float | None]) -> None:
        """Log metrics for a newly published table and save them alongside its data."""
        path = filesystem.join(table_path(self.folder, name), METRICS_FILE)
        filesystem.write_text(self.spark, path, json.dumps(metrics, indent=2))
        logger.info("%s: %s", name, metrics)

    def read(self, name: str) -> DataFrame:
        """Read a published table, raising `FileNotFoundError` if it is missing or incomplete."""
        if (profile := self.profile(name)) is None:
            raise FileNotFoundError(f"{self.folder} holds no finished table {name!r}")
        schema = ", ".join(
            f"`{column}` {dtype}" for column, dtype in profile["schema"].items()
        )
        return self.spark.read.schema(schema).parquet(self._location(name))

    def profile(self, name: str) -> dict | None:
        """Return a table's recorded row count, schema and preview, or None if it isn't complete."""
        path = filesystem.join(self._location(name), PROFILE_FILE)
        if not filesystem.exists(self.spark, path):
            return None
        return json.loads(filesystem.read_text(self.spark, path))

    def row_count(self, name: str) -> int:
        """Return the recorded row count of a completed table."""
        return self.profile(name)["row_count"]

    def _claim(self, name: str) -> None:
        marker_path = filesystem.join(self.folder, "_published", name)
        if filesystem.exists(self.spark, marker_path):
            return
        path = table_path(self.folder, name)
        if filesystem.exists(self.spark, path):
            raise FileExistsError(
                f"{path} is not earlier output, so it won't be replaced"
            )
        filesystem.write_text(self.spark, marker_path, "")

    def _staged(self, name: str, state: str = "complete") -> str:
        return filesystem.join(self.folder, "_staged", name, state)

    def _location(self, name: str) -> str:
        """Return the table's path, falling back to its staging path during promotion."""
        path = table_path(self.folder, name)
        return path if filesystem.exists(self.spark, path) else self._staged(name)

    def _stage(self, name: str, table: DataFrame) -> None:
        temp_path = self._staged(name, _generate_unique_name())
        with filesystem.draft_folder(self.spark, temp_path):
            row_count, preview = _write_and_preview(table, temp_path)
            profile = {
                "run_key": self.run_key,
                "row_count": row_count,
                "schema": dict(table.dtypes),
                "preview": preview,
            }
            profile_file = filesystem.join(temp_path, PROFILE_FILE)
            filesystem.write_text(
                self.spark, profile_file, json.dumps(profile, indent=2)
            )
            filesystem.move(self.spark, temp_path, self._staged(name))
        logger.info("%s: wrote %d rows", name, profile["row_count"])

    def _switch(self, name: str) -> None:
        """Promote the fully staged table, if any, to its final path."""
        if not filesystem.exists(self.spark, self._staged(name)):
            return
        path = table_path(self.folder, name)
        if filesystem.exists(self.spark, path):
            archive_path = filesystem.join(
                self.folder, "_superseded", name, _generate_unique_name()
            )
            filesystem.move(self.spark, path, archive_path)
        filesystem.move(self.spark, self._staged(name), path)
        self.spark.catalog.refreshByPath(path)

    def _is_finished(self, name: str, table: DataFrame) -> bool:
        profile = self.profile(name) if self.run_key else None
        if profile is None:
            return False
        return profile["run_key"] == self.run_key and profile["schema"] == dict(
            table.dtypes
        )


def run_key(spark: SparkSession, inputs: Sequence[str], *settings: object) -> str:
    """Fingerprint a run from its settings and its input files' paths, sizes and modification times.

    A restart gets the same key as the interrupted run. Changing the inputs or settings changes the
    key, so stale output is not reused. File contents are not read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(inputs))
    )
    fingerprint = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return settings_key(fingerprint, *settings)


def settings_key(*settings: object) -> str:
    """Return a short hash of the given settings."""
    return hashlib.sha256(json.dumps(list(map(str, settings))).encode()).hexdigest()[
        :16
    ]


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Record the settings used to build a folder's tables, and raise if they later differ.

    Otherwise, an incrementally updated table could mix rows produced with different settings.
    """
    path = filesystem.join(folder, "_settings.json")
    requested = {name: str(value) for name, value in settings.items()}
    if not filesystem.exists(spark, path):
        filesystem.write_text(spark, path, json.dumps(requested))
    elif (pinned := json.loads(filesystem.read_text(spark, path))) != requested:
        raise ValueError(
            f"{folder} was built with {pinned}, not {requested}; use a new output folder"
        )


def raise_on_rejects(rejects: DataFrame, description: str) -> None:
    """Fail a strict run if any rows were rejected, including one example in the error."""
    if example := rejects.first():
        raise RejectedInputError(f"{description}: {example.asDict()}")


def _generate_unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def _write_and_preview(table: DataFrame, folder: str) -> tuple[int, list[dict]]:
    """Write a table and return its row count and preview, both observed during the write.

    The preview comes from the first partition. If that has too few rows, the table is read back.
    """
    row_json = _preview_json(table)
    observation = Observation()
    preview_exprs = (
        F.max(F.when(F.monotonically_increasing_id() == index, row_json)).alias(
            f"row_{index}"
        )
        for index in range(PREVIEW_ROWS)
    )
    observed = table.observe(observation, F.count("*").alias("rows"), *preview_exprs)
    observed.write.mode("append").parquet(folder)

    metrics = observation.get
    row_count = metrics["rows"]
    json_rows = [
        metrics[f"row_{index}"] for index in range(min(row_count, PREVIEW_ROWS))
    ]
    if all(json_rows):
        return row_count, [json.loads(text) for text in json_rows]
    return row_count, _preview(
        table.sparkSession.read.schema(table.schema).parquet(folder)
    )


def _preview(table: DataFrame) -> list[dict]:
    return [
        json.loads(text)
        for (text,) in table.select(_preview_json(table)).take(PREVIEW_ROWS)
    ]


def _preview_json(table: DataFrame) -> Column:
    row_struct = F.struct(
        *(
            _format_preview_column(name, dtype).alias(name)
            for name, dtype in table.dtypes
        )
    )
    return F.to_json(row_struct, {"timeZone": "UTC", "ignoreNullFields": "false"})


def _format_preview_column(name: str, kind: str) -> Column:
    """Format a column for the preview, showing only the size of arrays, binaries and documents."""
    column = F.col(f"`{name}`")
    if kind.startswith("array"):
        return F.concat(F.lit("<"), F.array_size(column), F.lit(" items>"))
    if kind == "binary" or name in _DOCUMENT_COLUMNS:
        return F.concat(F.lit("<"), F.octet_length(column), F.lit(" bytes>"))
    return column
