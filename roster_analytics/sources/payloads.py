"""Parse response bodies of the form `{"data": [[html, html, ...], ...]}`.

Bodies are decoded in Arrow batches during the scan stage, so only the extracted values are
shuffled. Spark's built-in JSON functions are unsuitable: they accept trailing text after the
closing brace and coerce cells of any type to strings.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roster_analytics.functions.text import WHITE_SPACE
from roster_analytics.operators.decoding import decode_column
from roster_analytics.sources.markup import (
    REPLACEMENT_CHARACTER,
    nth_text_node,
    iter_text_nodes,
)

_INTEGER_PATTERN = re.compile("([+-]?)0*([0-9]{1,19})")
_BIGINT_RANGE = range(-(2**63), 2**63)
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_MAX_CACHE_CHARACTERS = 1_000_000
# Matches a string (possibly unterminated), a bracket, or a run of other characters.
_JSON_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]|[^][{}"]++', re.DOTALL)
_MAX_PARSE_DEPTH = 200


class _InvalidPayloadError(Exception):
    """Raised when a body yields no records. Its arguments are an outcome code and a message."""


@dataclass(frozen=True)
class Field:
    """A field in a payload row, located by zero-based cell and text node indexes."""

    name: str
    cell: int
    node: int
    is_number: bool = False

    @property
    def declaration(self) -> str:
        """The field's name and type as a Spark DDL string."""
        return f"`{self.name}` {'bigint' if self.is_number else 'string'}"

    def read(self, markup: str) -> str | int:
        """Parse this field's value from its cell's HTML, trimming surrounding whitespace."""
        text = nth_text_node(markup, self.node)
        if text is None:
            raise _InvalidPayloadError(
                "malformed", f"{self.name}: cell {self.cell} has no node {self.node}"
            )
        text = text.strip(WHITE_SPACE)
        if not self.is_number:
            return _replace_lone_surrogates(text)
        int_match = _INTEGER_PATTERN.fullmatch(text)
        if int_match and (number := int(int_match[1] + int_match[2])) in _BIGINT_RANGE:
            return number
        raise _InvalidPayloadError("malformed", f"{self.name}: not a whole number")


class _BoundedCache(dict):
    """A cache of `read` results that is cleared once the total key length exceeds a limit."""

    def __init__(self, read: Callable):
        super().__init__()
        self.read = read
        self.characters = 0

    def __missing__(self, text: str | bytes) -> object:
        if self.characters > _MAX_CACHE_CHARACTERS:
            self.clear()
            self.characters = 0
        self.characters += len(text)
        result = self[text] = self.read(text)
        return result


def decode_payloads(
    responses: DataFrame,
    column: str,
    fields: Sequence[Field],
    output_names: Sequence[str],
    copy_key: str | None = None,
) -> DataFrame:
    """Replace a response body column with `outcome`, `reason`, `payload_rows` and `records`.

    `outcome` is the first match among 'bad_json', 'no_data', 'empty', 'incomplete' (a null or
    empty row), 'malformed' (a row lacks one of `fields`) and 'ok'. One invalid row rejects the
    whole response, since a partial list would look like a complete, shorter one. All fields are
    validated, but `records` contains only those in `output_names`, and is omitted if there are
    none. `copy_key` is forwarded to `decode_column`.
    """
    selected = [field for field in fields if field.name in output_names]
    # Cache parsed values: party, district and gender repeat across rows, and polling a district
    # returns duplicate bodies.
    field_caches = {field: _BoundedCache(field.read) for field in fields}

    def parse_body(body: bytes) -> tuple:
        outcome = "ok"
        reason = None
        row_count = None
        records = None
        try:
            rows = _parse_data_rows(body)
            row_count = len(rows)
            columns = _transpose_rows(rows)
            values = {
                field: _extract_field_values(columns, field, cache)
                for field, cache in field_caches.items()
            }
            records = list(zip(*(values[field] for field in selected)))
        except _InvalidPayloadError as error:
            outcome, reason = error.args
        return (
            (outcome, reason, row_count, records)
            if selected
            else (outcome, reason, row_count)
        )

    body_cache = _BoundedCache(parse_body)
    schema = "outcome string, reason string, payload_rows int"
    if selected:
        schema += f", records array<struct<{', '.join(field.declaration for field in selected)}>>"
    return decode_column(
        responses, column, lambda body: [body_cache[body or b""]], schema, copy_key
    )


def count_cell_nodes(
    responses: DataFrame, column: str, cell_indexes: Sequence[int]
) -> DataFrame:
    """Replace each body with its cell counts (`cells`), grouped by `cell_no` and `node_count`.

    Rows do not need to be valid; missing and non-string cells are skipped.
    """
    node_counts = _BoundedCache(lambda markup: len(list(iter_text_nodes(markup))))

    def decode(body: bytes | None) -> Iterator[tuple]:
        try:
            rows = [row for row in _parse_data_rows(body) if isinstance(row, list)]
        except _InvalidPayloadError:
            return
        for cell_no in cell_indexes:
            cells = [row[cell_no] for row in rows if cell_no < len(row)]
            histogram = Counter(
                [node_counts[cell] for cell in cells if isinstance(cell, str)]
            )
            for node_count, occurrences in histogram.items():
                yield cell_no, node_count, occurrences

    return decode_column(
        responses, column, decode, "cell_no int, node_count int, cells bigint"
    )


def read_data_arrays(responses: DataFrame, column: str) -> DataFrame:
    """Replace each body that has a data array with `data`, nulling wrongly typed rows and cells."""

    def normalize_row(row: object) -> list[str | None] | None:
        if not isinstance(row, list):
            return None
        return [
            _replace_lone_surrogates(cell) if isinstance(cell, str) else None
            for cell in row
        ]

    def decode(body: bytes | None) -> Iterator[tuple]:
        with suppress(_InvalidPayloadError):
            yield ([normalize_row(row) for row in _parse_data_rows(body)],)

    return decode_column(responses, column, decode, "data array<array<string>>")


def read_cells(
    responses: DataFrame, column: str, cell_no: int, copy_key: str
) -> DataFrame:
    """Replace each body that has a data array with `cells`, its rows' strings at `cell_no`."""

    def decode(body: bytes | None) -> Iterator[tuple]:
        with suppress(_InvalidPayloadError):
            rows = (
                row
                for row in _parse_data_rows(body)
                if isinstance(row, list) and cell_no < len(row)
            )
            yield (
                [
                    _replace_lone_surrogates(row[cell_no])
                    for row in rows
                    if isinstance(row[cell_no], str)
                ],
            )

    return decode_column(responses, column, decode, "cells array<string>", copy_key)


def extract_field(cells: DataFrame, column: str, field: Field) -> DataFrame:
    """Add the field's `node_text` and parsed value, null if unavailable. Cells must be non-null."""

    def decode(cell: bytes) -> Iterator[tuple]:
        markup, value = cell.decode(), None
        with suppress(_InvalidPayloadError):
            value = field.read(markup)
        yield nth_text_node(markup, field.node), value

    input_df = cells.withColumn("_cell", cells[column])
    return decode_column(
        input_df, "_cell", decode, f"node_text string, {field.declaration}"
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON can escape but UTF-8 cannot encode."""
    return text if text.isascii() else _LONE_SURROGATE.sub(REPLACEMENT_CHARACTER, text)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _loads(text: str) -> object:
    # Numeric values are unused, so parse them as `float` to avoid the digit limit of `int`.
    return json.loads(text, parse_int=float, parse_constant=_reject_json_constant)


def _collapse_deep_nesting(text: str) -> str:
    """Validate deeply nested JSON values, innermost first, and replace each with `[]`."""
    stack, depth = [[]], 0
    for token in _JSON_TOKEN.findall(text):
        if token in ("[", "{"):
            depth += 1
            if depth == len(stack) * _MAX_PARSE_DEPTH:
                stack.append([])
        stack[-1].append(token)
        if token in ("]", "}"):
            if len(stack) > 1 and depth == (len(stack) - 1) * _MAX_PARSE_DEPTH:
                _loads("".join(stack.pop()))
                stack[-1].append("[]")
            depth -= 1
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return "".join(stack[0])


def _parse_json(text: str) -> object:
    try:
        return _loads(text)
    except RecursionError:
        return _loads(_collapse_deep_nesting(text))


def _parse_data_rows(body: bytes | None) -> list:
    try:
        payload = _parse_json((body or b"").decode(errors="replace"))
    except ValueError as error:
        raise _InvalidPayloadError("bad_json", str(error)) from None
    rows = payload.get("data") if isinstance(payload, dict) else None
    if not isinstance(rows, list):
        raise _InvalidPayloadError("no_data", "the body has no array named data")
    return rows


def _transpose_rows(rows: list) -> list[tuple]:
    """Validate rows and transpose them into columns, truncating to the shortest row."""
    if not rows:
        raise _InvalidPayloadError("empty", "the list has no rows")
    if None in rows or [] in rows:
        raise _InvalidPayloadError("incomplete", "a row is null or empty")
    if set(map(type, rows)) != {list}:
        raise _InvalidPayloadError("malformed", "a row is not an array")
    return list(zip(*rows))


def _extract_field_values(
    columns: list[tuple], field: Field, cache: _BoundedCache
) -> list:
    if field.cell >= len(columns) or set(map(type, columns[field.cell])) != {str}:
        raise _InvalidPayloadError(
            "malformed", f"{field.name}: cell {field.cell} is absent or not text"
        )
    return list(map(cache.__getitem__, columns[field.cell]))
