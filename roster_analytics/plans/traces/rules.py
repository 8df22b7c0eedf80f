"""Shared helper for tracing a transformation rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trace_rule(
    df: DataFrame, input_cols: Sequence[str], **outputs: Column
) -> DataFrame:
    """Return each distinct combination of `input_cols` with its `row_count` and rule `outputs`."""
    counts = df.groupBy(*input_cols).agg(F.count("*").alias("row_count"))
    return counts.select("*", *(expr.alias(name) for name, expr in outputs.items()))
