"""Apply a lightweight Python decoder to a column of documents in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roster_analytics.operators.copies import deduplicate_batch

_ROWS_PER_BATCH = 512


def decode_column(
    df: DataFrame,
    column: str,
    decode: Callable[[bytes | None], Iterable[tuple]],
    schema: str,
    dedup_key: str | None = None,
) -> DataFrame:
    """Replace a string or binary `column` with the `schema` rows `decode` produces from its bytes.

    Unlike a scalar UDF, this decodes once regardless of downstream filters and projections, and the
    JVM doesn't buffer the documents during decoding. Other columns are passed through and can't be
    pruned afterwards, so select and filter first.

    If `dedup_key` is set, each Arrow batch decodes only the first row per key. This doesn't
    deduplicate globally, but it keeps large numbers of duplicates out of the next shuffle.
    """
    decoded_schema = StructType.fromDDL(schema)
    decoded_types = to_arrow_schema(decoded_schema).types
    output_schema = StructType([*df.drop(column).schema, *decoded_schema])
    names = output_schema.names

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if dedup_key:
                batch = deduplicate_batch(batch, dedup_key)
            passthrough_cols = batch.drop_columns(column).columns
            rows = (
                (source_index, *row)
                for source_index, document in enumerate(batch[column])
                for row in decode(document.as_py())
            )
            for row_batch in batched(rows, _ROWS_PER_BATCH):
                source_indices, *values = zip(*row_batch)
                arrays = [
                    array.take(pa.array(source_indices)) for array in passthrough_cols
                ]
                yield pa.record_batch(
                    [*arrays, *map(pa.array, values, decoded_types)], names=names
                )

    binary_df = df.withColumn(column, df[column].cast("binary"))
    return binary_df.mapInArrow(decode_batches, output_schema)
