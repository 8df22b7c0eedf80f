"""Find rows with a hash in common, optimized for dozens of hashes per row and few matches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roster_analytics.functions.numbers import ceil_divide
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.sources.scratch import materialize

ROWS_PER_SHARD = 100_000

_SHARD_CHUNK_SCHEMA = "_shard bigint, _hashes array<bigint>, _places array<int>"
_SHARED_SIGNATURE_SCHEMA = "signature bigint, place int, sharers bigint"


def find_shared_signatures(
    df: DataFrame,
    scope: Sequence[str],
    column: str,
    signature_fn: Callable[[pa.Array], pa.ListArray],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return one row per input row and `signature` shared with another row in the same scope.

    `signature_fn` maps each value of `column` to a list of 64-bit hashes. The result also includes
    `place`, the signature's zero-based index in that list, and `sharers`, the number of result
    rows with that scope and signature.

    Each scope is hash-partitioned into one shard per `rows_per_shard` rows, so task size does not
    grow with the scope. A row is sent to a shard once, with that shard's hashes packed in an array,
    so in a small scope it is shuffled once instead of once per hash. `df` is read twice, the
    second time only for its scope columns.
    """
    input_cols = df.columns
    chunk_schema = StructType([*df.schema, *StructType.fromDDL(_SHARD_CHUNK_SCHEMA)])
    result_schema = StructType(
        [*df.schema, *StructType.fromDDL(_SHARED_SIGNATURE_SCHEMA)]
    )
    chunk_cols = chunk_schema.names
    arrow_schema = to_arrow_schema(result_schema)

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, *chunk_arrays = _split_by_shard(
                signature_fn(batch[column]), batch["_shards"].to_numpy()
            )
            columns = batch.select(input_cols).take(row_indices).columns
            yield pa.record_batch(columns + chunk_arrays, chunk_cols)

    def filter_shared(shard: pa.Table) -> pa.Table:
        row_indices, *match_arrays = _find_shared_hashes(
            shard["_hashes"], shard["_places"]
        )
        return pa.table(
            shard.select(input_cols).take(row_indices).columns + match_arrays,
            schema=arrow_schema,
        )

    # There are few large scopes. Materializing gives Spark size statistics, so below the broadcast
    # threshold the join avoids shuffling the input.
    shard_counts = df.groupBy(*scope).agg(
        ceil_divide(F.count("*"), rows_per_shard).alias("_shards")
    )
    large_scopes = materialize(shard_counts.where(F.col("_shards") > 1), "large-scopes")
    return (
        null_safe_join(df, large_scopes, scope, "left")
        .fillna({"_shards": 1})
        .mapInArrow(shard_batches, chunk_schema)
        .groupBy("_shard", *scope)
        .applyInArrow(filter_shared, result_schema)
    )


def _split_by_shard(hash_lists: pa.ListArray, shard_counts: np.ndarray) -> list:
    """Split each hash list by shard. Return each chunk's row index, shard, hashes and positions."""
    hashes = hash_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(hash_lists).to_numpy()
    positions = np.arange(len(hashes)) - np.searchsorted(row_indices, row_indices)
    shards = hashes % shard_counts[row_indices]
    order = np.lexsort([shards, row_indices])
    shards = shards[order]
    starts = np.flatnonzero(
        np.diff(row_indices, prepend=-1) | np.diff(shards, prepend=-1)
    )
    offsets = np.append(starts, len(hashes)).astype(np.int32)
    sorted_arrays = (hashes[order], positions[order].astype(np.int32))
    return [
        row_indices[starts],
        shards[starts],
        *(pa.ListArray.from_arrays(offsets, x) for x in sorted_arrays),
    ]


def _find_shared_hashes(
    hash_lists: pa.ChunkedArray, position_lists: pa.ChunkedArray
) -> list:
    """Return the row indices, values, positions and counts of hashes found in multiple lists."""
    hashes = pc.list_flatten(hash_lists).to_numpy()
    positions = pc.list_flatten(position_lists).to_numpy()
    row_indices = pc.list_parent_indices(hash_lists).to_numpy()
    _, first_indices, inverse, counts = np.unique_all(hashes)
    is_shared = (
        np.bincount(
            inverse, weights=row_indices != row_indices[first_indices][inverse]
        )[inverse]
        > 0
    )
    return [
        values[is_shared]
        for values in (row_indices, hashes, positions, counts[inverse])
    ]
