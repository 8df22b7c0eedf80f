"""Parse the first table of an HTML page into rows of cells."""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal

from roster_analytics.functions.text import WHITE_SPACE
from roster_analytics.sources.documents import TableRow, UnreadableDocumentError
from roster_analytics.sources.markup import TOKEN, decode_entities

_ROW_END_TAGS = {"/tr", "thead", "/thead", "tbody", "/tbody", "tfoot", "/tfoot"}
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SPAN = re.compile(r"""["']?\s*\+?([0-9]+)""")
_WHITESPACE_PATTERN = re.compile(f"[{WHITE_SPACE}]+")


@dataclass
class _Cell:
    rows: float
    columns: int
    start: int = 0
    pieces: list[str] = field(default_factory=list)


def first_table_rows(content: bytes, compact: bool = False) -> list[TableRow]:
    """Return the rows of a page's first table, numbered from 0, repeating values across spans.

    Span size is unlimited. With `compact`, only columns in which a cell starts are kept. This is
    lossless for lookups by header, and makes a wide span cost no more than a single cell.
    """
    try:
        tokens = TOKEN.finditer(content.decode())
    except UnicodeDecodeError:
        tokens = TOKEN.finditer(content.decode("latin-1"))
    for token in tokens:
        if (token["tag"] or "").lower() == "table":
            return list(enumerate(_expand_spans(_parse_rows(tokens), compact)))
    raise UnreadableDocumentError("the page has no table")


def _parse_rows(tokens: Iterator[re.Match]) -> list[list[_Cell]]:
    """Parse rows until the table ends, flattening nested tables into the enclosing cell's text."""
    rows: list[list[_Cell]] = []
    row = cell = None
    depth = 0
    for token in tokens:
        tag = (token["tag"] or "").lower()
        depth += (tag == "table") - (tag == "/table")
        if depth < 0:
            break
        if token["text"] and cell is not None:
            cell.pieces.append(decode_entities(token["text"]))
        if depth:
            continue
        if tag == "tr" or (tag in ("td", "th") and row is None):
            row, cell = [], None
            rows.append(row)
        if tag in ("td", "th"):
            cell = _create_cell(token["attributes"])
            row.append(cell)
        elif tag in ("/td", "/th"):
            cell = None
        elif tag in _ROW_END_TAGS:
            row = cell = None
    return rows


def _create_cell(attributes: str) -> _Cell:
    spans: dict[str, int] = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        if span_match := _SPAN.match(value):
            spans.setdefault(name.lower(), int(Decimal(span_match[1])))
    # rowspan=0 extends to the last row.
    return _Cell(
        rows=spans.get("rowspan", 1) or math.inf, columns=spans.get("colspan", 1) or 1
    )


def _assign_cell_columns(rows: list[list[_Cell]]) -> Iterator[list[_Cell]]:
    """Set each cell's start column and yield the cells that cover each row."""
    active_cells: list[tuple[float, _Cell]] = []
    for row_no, row in enumerate(rows):
        active_cells = [
            (end_row, cell) for end_row, cell in active_cells if end_row > row_no
        ]
        occupied = sorted(
            ((cell.start, cell.columns) for _, cell in active_cells), reverse=True
        )
        next_col = 0
        for cell in row:
            while occupied and occupied[-1][0] <= next_col:
                next_col = max(next_col, sum(occupied.pop()))
            cell.start, next_col = next_col, next_col + cell.columns
            active_cells.append((row_no + cell.rows, cell))
        yield [cell for _, cell in active_cells]


def _expand_spans(rows: list[list[_Cell]], compact: bool) -> Iterator[list[str | None]]:
    cells_by_row = list(_assign_cell_columns(rows))
    start_cols = sorted({cell.start for row in rows for cell in row})
    for cells in cells_by_row:
        text_by_col: dict[int, str | None] = {}
        for cell in cells:
            bounds = cell.start, cell.start + cell.columns
            if compact:
                bounds = [bisect_left(start_cols, bound) for bound in bounds]
            text = _WHITESPACE_PATTERN.sub(" ", "".join(cell.pieces)).strip(" ") or None
            text_by_col |= dict.fromkeys(range(*bounds), text)
        yield [
            text_by_col.get(index) for index in range(max(text_by_col, default=-1) + 1)
        ]
