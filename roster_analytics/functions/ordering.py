"""Sort keys for aggregates and arrays, where `asc_nulls_last` can't be used."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by `columns` with nulls last, preserving the column names."""
    return F.struct(*(field for name in columns for field in (F.isnull(name), name)))
