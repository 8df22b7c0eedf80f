"""Read the fetch log as a stream and run queries on it."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from roster_analytics.session import SHUFFLE_PARTITIONS
from roster_analytics.sources import filesystem
from roster_analytics.sources.keyed_table import KeyedTable
from roster_analytics.sources.scratch import is_single_machine, resolve_output_folder
from roster_analytics.sources.tables import SCHEMAS, table_path

# Cap the micro-batch size to limit the work lost if a job stops while processing a backlog.
BYTES_PER_BATCH = 256 << 30

_QUERY_START_LOCK = threading.Lock()
_STREAM_DEFAULTS = {
    # State is unbounded without a watermark, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Even a few megabytes of compressed responses benefit from parallel decoding.
    "spark.sql.files.openCostInBytes": str(256 << 10),
}


class LogStream:
    """The fetch log source, output directory and trigger for one streaming job.

    By default the job stops after processing all available data. If `poll_seconds` is set, it
    polls for new files until its query is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        poll_seconds: int | None,
    ):
        if not poll_seconds and not filesystem.exists(
            spark, table_path(data_dir, "fetch_log")
        ):
            raise FileNotFoundError(f"{data_dir} holds no fetch log")
        self.spark = spark
        self.folder = filesystem.join(resolve_output_folder(spark, output_dir), name)
        self.poll_seconds = poll_seconds
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        # By default it would also skip files more than a week older than the newest one.
        self.log = (
            spark.readStream.schema(SCHEMAS["fetch_log"])
            .option("maxBytesPerTrigger", BYTES_PER_BATCH)
            .option("maxFileAge", "36500d")
            .parquet(filesystem.join(data_dir, "{fetch_log.parquet}"))
        )

    def table(self, name: str, keys: Sequence[str], schema: StructType) -> KeyedTable:
        """Return a keyed table in this job's directory for micro-batch upserts."""
        return KeyedTable(self.spark, filesystem.join(self.folder, name), keys, schema)

    def apply_changes(
        self, agg_df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> None:
        """Run an aggregation, passing each batch of updates to `process_batch` at least once."""
        writer = agg_df.writeStream.outputMode("update")
        self.run(
            writer.foreachBatch(lambda batch_df, _batch_id: process_batch(batch_df))
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Start a query from this job's checkpoint and wait for it to terminate."""
        writer = writer.option(
            "checkpointLocation", filesystem.join(self.folder, "checkpoint")
        )
        if self.poll_seconds:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)

        with _QUERY_START_LOCK, _override_stream_settings(self.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _override_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily override the session config so that a query can copy it at startup."""
    conf = spark.conf
    settings = {name: conf.get(name, value) for name, value in _STREAM_DEFAULTS.items()}
    if is_single_machine(spark):
        # State partitions are never coalesced, and a single machine needs at most one per core.
        cores = spark.sparkContext.defaultParallelism
        settings[SHUFFLE_PARTITIONS] = str(
            min(cores, int(conf.get(SHUFFLE_PARTITIONS)))
        )

    original_settings = {name: conf.get(name, None) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
