"""Atomically replace rows by key in a Parquet table without rewriting the whole table."""

import json
import re
from collections.abc import Sequence
from contextlib import suppress
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roster_analytics.operators.joins import null_safe_join
from roster_analytics.sources import filesystem

_KINDS = _SNAPSHOT, _CHANGE, _SUMMARY = "snapshot", "change", "summary"
_WRITE_NAME = re.compile(f"[0-9]{{9}}-({'|'.join(_KINDS)})")
_SUCCESS_MARKER = "_SUCCESS"
_LAST_COMPACTION_FILE = "_last_fold.json"


class KeyedTable:
    """A merge-on-read table stored as numbered Parquet writes: a snapshot followed by changes.

    Each key's rows come from the latest write containing that key. A write is committed by its
    `_SUCCESS` marker, so an interruption never leaves a key partially replaced. Committed writes
    are never modified or deleted, so a DataFrame read before a change still sees the earlier
    version. Concurrent writers are not supported.

    After `max_changes` changes, they are compacted into a new snapshot if they total at least half
    the old snapshot's size, or otherwise into one summary write. Compaction cost thus scales with
    bytes changed. Readers start from the last compaction, so a retention policy can expire the
    superseded writes.

    `schema` is required only to write to the table, or to read one that may have no writes yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        max_changes: int = 20,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.schema = schema
        self.max_changes = max_changes

    def create_if_absent(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` if it has no committed writes."""
        if not self.version():
            self._write(_SNAPSHOT, self._marked(rows))

    def replace(self, rows: DataFrame, cleared_keys: DataFrame | None = None) -> None:
        """Replace all rows for each key in `rows`, and delete any other keys in `cleared_keys`.

        An empty change to an existing table is not committed.
        """
        self._write(_CHANGE, self._marked(rows, cleared_keys))
        (base, *changes), _ = self._state()
        if len(changes) < self.max_changes:
            return
        if 2 * sum(map(self._bytes, changes)) >= self._bytes(base):
            self._write(_SNAPSHOT, self._marked(self.read()))
        else:
            self._write(_SUMMARY, self._latest(changes))
        filesystem.write_hint_file(
            self.spark, self._path(_LAST_COMPACTION_FILE), json.dumps(self._state()[0])
        )

    def read(self) -> DataFrame:
        """Return the current rows. Key matching is null-safe."""
        writes, _ = self._state()
        if not writes and self.schema is None:
            raise FileNotFoundError(f"{self.folder} holds no finished write")
        if not writes:
            return self.spark.createDataFrame([], self.schema)
        return self._latest(writes).filter(~F.col("_cleared")).drop("_cleared")

    def version(self) -> int:
        """Return the table version, which increases with each commit and is 0 before the first."""
        return max(map(_parse_write_number, self._state()[0]), default=0)

    def _path(self, *names: str) -> str:
        return filesystem.join(self.folder, *names)

    def _exists(self, *names: str) -> bool:
        return filesystem.exists(self.spark, self._path(*names))

    def _bytes(self, write: str) -> int:
        return filesystem.total_bytes(self.spark, self._path(write))

    def _state(self) -> tuple[list[str], int]:
        """Return the active writes, oldest first, and the next unused write number."""
        names = self._known_writes()
        for write_no in count(max(map(_parse_write_number, names), default=0) + 1):
            new_writes = list(
                filter(self._exists, (f"{write_no:09d}-{kind}" for kind in _KINDS))
            )
            if not new_writes:
                break
            names += new_writes
        active = []
        for name in names:
            if self._exists(name, _SUCCESS_MARKER):
                keep_count = {_SNAPSHOT: 0, _SUMMARY: 1, _CHANGE: len(active)}[
                    name.partition("-")[2]
                ]
                active[keep_count:] = [name]
        return active, write_no

    def _known_writes(self) -> list[str]:
        """Return the writes recorded at the last compaction, falling back to a folder listing."""
        if self._exists(_LAST_COMPACTION_FILE):
            with suppress(json.JSONDecodeError, Py4JJavaError):
                return json.loads(
                    filesystem.read_text(self.spark, self._path(_LAST_COMPACTION_FILE))
                )
        return list(
            filter(
                _WRITE_NAME.fullmatch, filesystem.child_names(self.spark, self.folder)
            )
        )

    def _scan(self, writes: Sequence[str]) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            file_schema = (
                StructType(list(self.schema))
                .add("_cleared", "boolean")
                .add("_write", "long")
            )
            reader = reader.schema(file_schema)
        return reader.parquet(*map(self._path, writes))

    def _latest(self, writes: Sequence[str]) -> DataFrame:
        """Return each key's rows and tombstones from the latest of `writes` containing that key."""
        rows = self._scan(writes)
        if len(writes) > 1:
            latest = (
                self._scan(writes[1:])
                .groupBy(*self.keys)
                .agg(F.max("_write").alias("_last"))
            )
            rows = null_safe_join(rows, latest, self.keys, "left").filter(
                F.col("_last").isNull() | (F.col("_write") == F.col("_last"))
            )
        return rows.drop("_write", "_last")

    def _marked(
        self, rows: DataFrame, cleared_keys: DataFrame | None = None
    ) -> DataFrame:
        upserts = rows.select(*self.schema.names, F.lit(False).alias("_cleared"))
        if cleared_keys is None:
            return upserts
        tombstones = cleared_keys.select(*self.keys, F.lit(True).alias("_cleared"))
        return upserts.unionByName(tombstones, allowMissingColumns=True)

    def _write(self, kind: str, df: DataFrame) -> None:
        (active, write_no), observation = self._state(), Observation()
        name = f"{write_no:09d}-{kind}"
        with filesystem.draft_folder(self.spark, self._path(name)) as cancel_cleanup:
            (
                df.withColumn("_write", F.lit(write_no).cast("long"))
                .observe(observation, F.count("*").alias("rows"))
                .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
                .parquet(self._path(name), mode="append")
            )
            if kind != _CHANGE or not active or observation.get["rows"]:
                cancel_cleanup()
                filesystem.write_text(self.spark, self._path(name, _SUCCESS_MARKER), "")


def _parse_write_number(write: str) -> int:
    return int(write.partition("-")[0])
