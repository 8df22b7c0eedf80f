"""Brute-force reference implementations of parsing and matching, independent of library code."""

import io
import json
import re
from html.parser import HTMLParser
from itertools import product
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile


class _HtmlEventCollector(HTMLParser):
    def __init__(self, markup):
        super().__init__()
        self.events = []
        self.feed(markup)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.events.append((tag, dict(attrs)))

    def handle_endtag(self, tag):
        self.events.append(("/" + tag, None))

    def handle_decl(self, decl):
        self.events.append(("#doctype", None))

    def handle_comment(self, data):
        self.events.append(("#comment", data))

    def handle_data(self, data):
        if self.events and self.events[-1][0] == "#text":
            data = self.events.pop()[1] + data
        self.events.append(("#text", data))


def text_nodes(markup):
    return [
        value
        for event_type, value in _HtmlEventCollector(markup).events
        if event_type in ("#text", "#comment")
    ]


def records(status, body):
    """Parse a response into candidate records, or return an empty list if any part is invalid."""
    try:
        parsed_records = []
        for row in json.loads(body)["data"] if status == 200 else []:
            party, district, number, name, gender = (
                text_nodes(row[cell_index])[node_index].strip()
                for cell_index, node_index in [(0, 0), (1, 1), (2, 1), (4, 0), (5, 0)]
            )
            if (
                not re.fullmatch("[+-]?[0-9]+", number)
                or not -(2**63) <= int(number) < 2**63
            ):
                return []
            parsed_records.append((party, district, int(number), name, gender))
        return parsed_records
    except (ValueError, TypeError, LookupError):
        return []


def parse_page_grid(markup):
    """Return the first HTML table as {row number: {column: text}}, or None if there is no table."""
    events = _HtmlEventCollector(markup or "").events
    event_types = [event_type for event_type, _ in events]
    if "table" not in event_types:
        return None
    grid, row, fragments = {}, -1, []
    for event_type, value in events[
        event_types.index("table") : event_types.index("/table")
    ]:
        if event_type == "#text":
            fragments.append(value)
        elif event_type in ("tr", "td", "th", "/tr", "/td", "/th"):
            row, fragments = row + (event_type == "tr"), []
        if event_type in ("td", "th"):
            start_column = next(
                column for column in range(1000) if (row, column) not in grid
            )
            spans = (range(int(value.get(span, 1))) for span in ("rowspan", "colspan"))
            grid.update(
                {(row + i, start_column + j): fragments for i, j in product(*spans)}
            )
    return {
        row_number: {
            column: " ".join("".join(fragments).split())
            for (cell_row, column), fragments in grid.items()
            if cell_row == row_number
        }
        for row_number in range(row + 1)
    }


def parse_sheet_grid(content):
    """Return the first worksheet as {row number: {column letter: text}}, skipping blank rows.

    Return None if `content` is not a ZIP archive.
    """
    try:
        archive = ZipFile(io.BytesIO(content or b""))
    except BadZipFile:
        return None

    def read_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag):
        runs = node.getElementsByTagName(tag)
        return "".join(child.data for run in runs for child in run.childNodes)

    rel_id = read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == rel_id
    )
    shared_strings = [
        get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    grid = {}
    for cell in read_elements(target.removeprefix("/xl/"), "c"):
        value = get_text(cell, "t") or get_text(cell, "v")
        if value := (
            shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        ):
            cell_ref = cell.getAttribute("r")
            grid.setdefault(int(cell_ref[1:]), {})[cell_ref[0]] = value
    return grid


def get_header_columns(grid):
    """Map each uppercased header name to its leftmost column."""
    cells = sorted(grid[min(grid)].items(), reverse=True)
    return {name.upper(): column for column, name in cells if name}


def table_rows(grid, required, optional=()):
    """Return (row number, *required cells, *optional cells) for each data row.

    Return an empty list if any required header is missing.
    """
    if (
        not grid
        or not {name.upper() for name in required} <= get_header_columns(grid).keys()
    ):
        return []
    columns = [
        get_header_columns(grid).get(name.upper()) for name in [*required, *optional]
    ]
    return [
        (row_number, *(cells.get(column) or None for column in columns))
        for row_number, cells in sorted(grid.items())[1:]
    ]


def edits(a, b, limit):
    """Return the Levenshtein distance, or `limit + 1` if it exceeds `limit`."""
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b:
        return min(len(a) + len(b), limit + 1)
    if limit == 0:
        return 1
    return 1 + min(
        edits(x, y, limit - 1) for x, y in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def trigram_set(text):
    return {text[i : i + 3] for i in range(len(text) - 2)}


def connected_components(edges):
    """Map each node in `edges` to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components
