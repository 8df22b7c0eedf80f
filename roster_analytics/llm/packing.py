"""Length-bucketed sequence batching, with bucket boundaries that minimize padding."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roster_analytics.functions.numbers import floor_divide, ceil_divide
from roster_analytics.session import get_shuffle_partitions
from roster_analytics.sources.scratch import materialize

_ROWS_PER_STRIPE = 100_000
_STRIPES_PER_PARTITION = 4


def pack_into_batches(
    documents: DataFrame,
    length: Column | str = "n_tokens",
    doc_id: str = "doc_id",
    *,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Plan padded batches for documents of `length` tokens, returning one row per sequence.

    A document longer than `max_length` is split into multiple sequences rather than truncated;
    `piece` is the zero-based sequence index, and `start` and `n_tokens` locate it in the document.
    Each sequence is padded to the `padded_length` of its `bucket`. A bucket's sequences are
    shuffled using `seed` and packed into batches of at most `token_budget` padded tokens; only its
    last batch may be partial. `batch_id` is the global batch index and `slot` the position within
    the batch, both zero-based. The result is independent of input partitioning.

    A document with a null or non-positive length produces one row with no tokens, bucket or batch.
    Ids are passed through as is: null ids and duplicate rows each get their own slot.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "a batch must hold a sequence of max_length, and there must be a bucket"
        )
    length_col = F.col(length) if isinstance(length, str) else length
    lengths = documents.select(
        F.col(doc_id).alias("doc_id"), length_col.cast("long").alias("length")
    )
    sequences = _split_into_sequences(materialize(lengths, "lengths"), max_length)

    # Safe to collect: the histogram has at most `max_length` rows regardless of input size.
    non_empty = F.col("n_tokens") > 0
    histogram = dict(sequences.filter(non_empty).groupBy("n_tokens").count().collect())
    boundaries = np.array(optimal_boundaries(histogram, buckets), np.int64)
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // boundaries
    batch_counts = -(-bucket_sizes // batch_sizes)

    lower_boundaries = F.filter(
        _long_array_literal(boundaries), lambda boundary: boundary < F.col("n_tokens")
    )
    bucketed = sequences.withColumn(
        "bucket", F.when(non_empty, F.size(lower_boundaries))
    )
    batch_size = F.get(_long_array_literal(batch_sizes), "bucket")
    position = F.col("place")
    first_batch_id = F.get(
        _long_array_literal(np.cumsum(batch_counts) - batch_counts), "bucket"
    )
    return _assign_shuffled_positions(bucketed, int(bucket_sizes.sum()), seed).select(
        *bucketed.columns,
        F.get(_long_array_literal(boundaries), "bucket").alias("padded_length"),
        (first_batch_id + floor_divide(position, batch_size)).alias("batch_id"),
        (position % batch_size).alias("slot"),
    )


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` ascending bucket boundaries that minimize total padding.

    `histogram` maps each length to its sequence count. Ties are broken by choosing the lowest
    values for the later boundaries.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[j] is the minimum padded token count for the j shortest lengths with the buckets so far.
    cost = cumulative_counts * np.array([0, *lengths])
    split_points = [np.zeros(len(cost), np.int64)]
    for _ in range(min(buckets, len(lengths)) - 1):
        split_points.append(np.zeros(len(cost), np.int64))
        for end in range(len(lengths), 0, -1):
            split_costs = (
                cost[:end]
                + (cumulative_counts[end] - cumulative_counts[:end]) * lengths[end - 1]
            )
            split_points[-1][end] = split_costs.argmin()
            cost[end] = split_costs[split_points[-1][end]]

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = split_points.pop()[end]
    return boundaries[::-1]


def _long_array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist()).cast("array<long>")


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    zero = F.lit(0).cast("long")
    length = F.greatest("length", zero)
    piece_indices = F.sequence(
        zero, F.greatest(ceil_divide(length, max_length) - 1, zero)
    )
    start = F.col("piece") * max_length
    return lengths.withColumn("piece", F.explode(piece_indices)).select(
        "doc_id",
        "piece",
        start.alias("start"),
        F.least(length - start, F.lit(max_length)).alias("n_tokens"),
    )


def _assign_shuffled_positions(
    sequences: DataFrame, num_rows: int, seed: int
) -> DataFrame:
    """Add `place`, each sequence's zero-based position in its bucket, ordered by a seeded hash.

    The hash's leading bits partition each bucket into stripes that are numbered independently, so
    the per-bucket window only processes one subtotal per stripe.
    """
    num_partitions = get_shuffle_partitions(sequences.sparkSession)
    num_stripes = max(
        num_rows // _ROWS_PER_STRIPE, num_partitions * _STRIPES_PER_PARTITION
    )
    key_columns = ["doc_id", "piece", "n_tokens"]
    hashed = (
        sequences.groupBy(*sequences.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("draw", F.xxhash64(F.lit(seed), *key_columns))
        .withColumn("stripe", F.shiftright("draw", 64 - num_stripes.bit_length()))
    )

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    bucket_window = Window.partitionBy("bucket").orderBy("stripe")
    stripe_window = Window.partitionBy("bucket", "stripe").orderBy("draw", *key_columns)
    stripe_offset = sum_preceding(F.sum("copies"), bucket_window).alias("base")
    first_position = F.zeroifnull("base") + sum_preceding(
        F.col("copies"), stripe_window
    )
    positions = F.sequence("first", F.col("first") + F.col("copies") - 1)
    return (
        hashed.join(
            hashed.groupBy("bucket", "stripe").agg(stripe_offset),
            ["bucket", "stripe"],
            "left",
        )
        .withColumn("first", first_position)
        .withColumn("place", F.explode(positions))
    )
