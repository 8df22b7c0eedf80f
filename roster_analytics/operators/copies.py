"""Map-side deduplication: drop duplicate rows within each task before any shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_batch(batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    """Return the first row for each value of `key`, which must be numeric and non-null."""
    _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
    return (
        batch
        if len(first_indices) == len(batch)
        else batch.take(np.sort(first_indices))
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch on a non-null numeric `key`, without a Spark sort or shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (deduplicate_batch(batch, key) for batch in batches)

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Apply `dropDuplicates` to a stream while avoiding skew from heavily duplicated rows.

    Spark does no map-side deduplication on streams, so all duplicates of a row would be shuffled to
    one task. Deduplicating each Arrow batch first sends at most one row per key per batch.
    """
    return deduplicate_within_batches(df, key).dropDuplicates([key])
