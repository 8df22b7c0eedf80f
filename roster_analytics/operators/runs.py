"""Gaps-and-islands operators that find consecutive runs per key and scale to skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster_analytics.operators.joins import null_safe_join
from roster_analytics.sources.scratch import materialize


def number_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `run_no`, which starts at 1 per key and increments when the non-null `value_col` changes.

    Rows are range-partitioned about evenly, so a hot key is not sorted in a single task. Changes
    are counted per partition, then offset using one summary row per key and partition.
    """
    # Range boundaries are sampled, so materialize the partition ids before using them twice.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_band", F.spark_partition_id()
    )
    partition_keys = [*keys, "_band"]
    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    counted = (
        materialize(partitioned, "bands")
        .withColumn(
            "_changed", F.lag(value_col).over(partition_window) != F.col(value_col)
        )
        .withColumn("_changes", F.count_if("_changed").over(partition_window))
    )

    summaries = counted.groupBy(*partition_keys).agg(
        F.min_by(value_col, "_changes").alias("_first"),
        F.max_by(value_col, "_changes").alias("_last"),
        F.max("_changes").alias("_inner"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_band")
    starts_new_run = ~F.col("_first").eqNullSafe(F.lag("_last").over(key_window))
    offsets = summaries.withColumn(
        "_runs", starts_new_run.cast("long") + F.col("_inner")
    ).select(
        *partition_keys,
        (F.sum("_runs").over(key_window) - F.col("_inner")).alias("_start")
    )

    run_no = F.col("_start") + F.col("_changes")
    return null_safe_join(counted, offsets, partition_keys).select(
        *df.columns, run_no.alias("run_no")
    )


def merge_adjoining(
    spans: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Merge contiguous [`first_no`, `last_no`] spans for each key.

    A key's spans must not overlap. They are sorted in one task, so split a long sequence into
    blocks and add the block to `keys`, then merge spans at block boundaries in a second pass.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("first_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_length = F.sum(F.col("last_no") - F.col("first_no") + 1).over(
        running_window
    )
    return (
        spans.withColumn("_skipped", F.col("last_no") - cumulative_length)
        .groupBy(*keys, "_skipped")
        .agg(
            *aggregates,
            F.min("first_no").alias("first_no"),
            F.max("last_no").alias("last_no")
        )
        .drop("_skipped")
    )
