"""Build a Spark session tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from roster_analytics.sources import filesystem

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 1 << 30

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    # One district or party can make up a third of a table; fixing that skew is worth a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use smaller read batches because responses with inline photos approach 1 MB each.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # A refresh generates several hundred classes, and streaming queries reuse theirs every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName("roster-analytics")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Passing it to `repartition` keeps a small, compute-heavy input from coalescing into one task.
    """
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Increase the shuffle partition count for large inputs, unless it was set explicitly.

    Adaptive execution coalesces small partitions but never increases the partition count.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        required_partitions = (
            filesystem.total_bytes(spark, data_dir) // _INPUT_BYTES_PER_PARTITION
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS, max(required_partitions, get_shuffle_partitions(spark))
        )
