"""Helpers for writing input tables and comparing results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from roster_analytics.definitions import build_sql_definition
from roster_analytics.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def crawl_time(days=0, **offset):
    """Return a UTC timestamp at the given offset from the start of the test crawl."""
    return datetime(2025, 9, 1, tzinfo=UTC) + timedelta(days=days, **offset)


def append_rows(data_dir, table_name, rows):
    """Append one Parquet file to an input table, filling missing trailing columns with nulls."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields}
    )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir, files=1, **tables):
    """Write the given rows to input tables in `data_dir`, creating all other tables empty."""
    for table_name in SCHEMAS:
        for file_index in range(files):
            append_rows(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def read_stored_rows(data_dir, table_name):
    """Read a table's rows as dicts without using Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_reference_sql(name, data_dir):
    """Run the named SQL definition on `data_dir` in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or list of rows to a multiset of tuples, rounding floats."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not (extra or missing), f"unexpected: {extra[:5]}, missing: {missing[:5]}"


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to `values` and return the results as a list."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(column_fn(df.value)).toArrow().column(0).to_pylist()


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )
