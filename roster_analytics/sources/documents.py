"""Parse documents that each contain one table into a single DataFrame of text rows.

A decoder only converts a document's bytes into rows of cells. Header validation, column
selection and filtering of invalid documents run in Spark and are shared by all formats.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.text import upper_case
from roster_analytics.operators.decoding import decode_column

# A row is (row number, cells). A decoder returns a document's rows, header first.
TableRow = tuple[int, list[str | None]]
TableDecoder = Callable[[bytes], list[TableRow]]

_BLOCK_ROWS = 500
_BLOCK_SCHEMA = (
    "block_no int, problem string, header array<string>, "
    "rows array<struct<row_no: int, cells: array<string>>>"
)
_BLOCK_COLUMNS = ("block_no", "problem", "header", "rows")


class UnreadableDocumentError(Exception):
    """Raised when a decoder cannot find a table in a document. The message gives the reason."""


@dataclass(frozen=True)
class TableLayout:
    """Mappings from output column names to the header names in a document's table.

    Header matching ignores case and order. For duplicate headers, the leftmost is used.
    """

    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)


def read_document_folder(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Recursively read a folder's files as `doc_id` (a hash of the path), `url` and `content`."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(
        F.xxhash64("path").alias("doc_id"), F.col("path").alias("url"), "content"
    )


def decode_documents(
    documents: DataFrame, column: str, decoder: TableDecoder
) -> DataFrame:
    """Decode each document into blocks of rows for the extraction and validation functions.

    Every document produces at least block 0. Long documents are split into several blocks so that
    Spark row size does not grow with sheet size. Other columns of `documents` are passed through.
    """

    def decode(content: bytes | None) -> Iterator[tuple]:
        try:
            if content is None:
                raise UnreadableDocumentError("the document has no content")
            table = decoder(content)
        except UnreadableDocumentError as error:
            yield 0, str(error), None, None
            return
        header, rows = (table[0][1], table[1:]) if table else ([], [])
        for block_no, start in enumerate(range(0, len(rows) or 1, _BLOCK_ROWS)):
            yield block_no, None, header, rows[start : start + _BLOCK_ROWS]

    blocks = decode_column(documents, column, decode, _BLOCK_SCHEMA)
    return blocks.withColumn("header", F.transform("header", upper_case))


def extract_document_rows(blocks: DataFrame, layout: TableLayout) -> DataFrame:
    """Extract `row_no` and the layout's columns from documents that have all required headers."""
    column_map = {**layout.required, **layout.optional}
    positions = F.transform(
        _header_names(column_map), lambda name: F.array_position("header", name)
    )
    passthrough_cols = blocks.drop(*_BLOCK_COLUMNS).columns
    rows = blocks.filter(F.array_size(_missing_headers(layout)) == 0).select(
        *passthrough_cols,
        positions.cast("array<int>").alias("places"),
        F.inline("rows"),
    )
    cells = (
        F.get("cells", F.col("places")[index] - 1).alias(column)
        for index, column in enumerate(column_map)
    )
    return rows.select(*passthrough_cols, "row_no", *cells)


def extract_document_cells(blocks: DataFrame) -> DataFrame:
    """Return each non-null data cell with its `row_no`, `column_no` and upper-cased header."""
    passthrough_cols = blocks.drop(*_BLOCK_COLUMNS).columns
    rows = blocks.select(*passthrough_cols, "header", F.inline("rows"))
    cells = rows.select("*", F.posexplode("cells").alias("place", "cell_text"))
    return cells.dropna(subset="cell_text").select(
        *passthrough_cols,
        "row_no",
        (F.col("place") + 1).alias("column_no"),
        F.get("header", "place").alias("header"),
        "cell_text",
    )


def validate_headers(blocks: DataFrame, layout: TableLayout) -> DataFrame:
    """Return `verdict`, `missing_headers`, `other_headers` and `reason`, one row per document.

    `verdict` is 'ok', 'missing_headers' or 'unreadable'. The header lists are sorted and delimited
    by `|`. `reason` is null for a valid document.
    """
    missing = _join_sorted(_missing_headers(layout))
    extra = _join_sorted(
        F.array_except(F.array_compact("header"), _header_names(layout.required))
    )
    status = (
        F.when(F.col("problem").isNotNull(), "unreadable")
        .when(missing != "", "missing_headers")
        .otherwise("ok")
    )
    reason = F.coalesce(
        "problem", F.when(missing != "", F.concat(F.lit("no header "), missing))
    )
    return blocks.filter(F.col("block_no") == 0).select(
        *blocks.drop(*_BLOCK_COLUMNS).columns,
        status.alias("verdict"),
        missing.alias("missing_headers"),
        extra.alias("other_headers"),
        reason.alias("reason"),
    )


def _header_names(column_map: Mapping[str, str]) -> Column:
    return F.transform(F.lit(list(column_map.values())), upper_case)


def _missing_headers(layout: TableLayout) -> Column:
    return F.array_except(_header_names(layout.required), "header")


def _join_sorted(names: Column) -> Column:
    return F.array_join(F.sort_array(names), "|")
