"""Read the raw cell values of a workbook's first sheet as text."""

import io
import posixpath
import re
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import ZipFile

from roster_analytics.sources.documents import TableRow, UnreadableDocumentError

_LEGACY_SIGNATURE = b"\xd0\xcf\x11\xe0"
_COLUMN_LETTERS = re.compile("[A-Z]{1,3}")
# XLSX escape sequence for characters that XML cannot represent, e.g. `_x000D_`.
_ESCAPE = re.compile("_x(00[0-9A-Fa-f]{2})_")
_ROW_NUMBERS = range(1, 2**31)


def first_sheet_rows(content: bytes) -> list[TableRow]:
    """Return the header and non-empty data rows of the first sheet, with their row numbers."""
    read_rows = (
        _read_legacy_rows if content.startswith(_LEGACY_SIGNATURE) else _read_xlsx_rows
    )
    try:
        return [
            row
            for index, row in enumerate(read_rows(content))
            if index == 0 or any(row[1])
        ]
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files can raise a wide range of archive, compression, XML and lookup errors.
        raise UnreadableDocumentError(f"not a readable workbook: {error}") from error


def _read_xlsx_rows(content: bytes) -> Iterator[TableRow]:
    archive = ZipFile(io.BytesIO(content))
    if corrupt_file := archive.testzip():
        raise ValueError(f"{corrupt_file} is damaged")
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_path)
    first_sheet, *_ = (
        dict(sheet.attrib) for sheet in _iter_elements(archive, workbook_path, "sheet")
    )
    (sheet_path,) = (
        parts[rel_id] for name, rel_id in first_sheet.items() if name.endswith("}id")
    )
    shared_strings = []
    if "sharedStrings" in parts:
        shared_strings = [
            _parse_rich_text(item)
            for item in _iter_elements(archive, parts["sharedStrings"], "si")
        ]

    row_no = 0
    for row in _iter_elements(archive, sheet_path, "row"):
        row_no = int(row.get("r", row_no + 1))
        if row_no not in _ROW_NUMBERS:
            raise ValueError(f"{row_no} is no row number")
        yield row_no, _parse_cells(row, shared_strings)


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship id and type."""
    directory, name = posixpath.split(part)
    parts = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", directory, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag to avoid holding a large sheet's tree in memory."""
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> list[str | None]:
    namespace = row.tag.removesuffix("row")
    values: dict[int, str] = {}
    col_index = -1
    for cell in row.findall(namespace + "c"):
        col_index = (
            _parse_column_index(cell.attrib["r"])
            if "r" in cell.attrib
            else col_index + 1
        )
        inline = cell.find(namespace + "is")
        text = (
            cell.findtext(namespace + "v")
            if inline is None
            else _parse_rich_text(inline)
        )
        if text:
            values[col_index] = (
                shared_strings[int(text)] if cell.get("t") == "s" else text
            )
    return [
        values.get(col_index) or None
        for col_index in range(max(values, default=-1) + 1)
    ]


def _parse_column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference, e.g. 0 for `A7` and 26 for `AA7`."""
    number = 0
    for letter in _COLUMN_LETTERS.match(cell_ref).group():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string's rich text runs, excluding phonetic annotations."""
    children = (child for child in item if not child.tag.endswith("}rPh"))
    runs = (
        node.text or ""
        for child in children
        for node in child.iter()
        if node.tag.endswith("}t")
    )
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), "".join(runs))


def _read_legacy_rows(content: bytes) -> Iterator[TableRow]:
    try:
        import xlrd
    except ImportError:
        raise ValueError(
            "binary .xls files need the xlrd package on the executors"
        ) from None
    sheet = xlrd.open_workbook(file_contents=content).sheet_by_index(0)
    for index in range(sheet.nrows):
        yield index + 1, [
            _format_legacy_cell(value) for value in sheet.row_values(index)
        ]


def _format_legacy_cell(value: str | float) -> str | None:
    """Format a cell as text. XLS stores all numbers as doubles, so strip their trailing `.0`."""
    return (value if isinstance(value, str) else repr(value).removesuffix(".0")) or None
