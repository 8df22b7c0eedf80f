import sys
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roster_analytics.sources.documents import UnreadableDocumentError
from roster_analytics.sources.workbook import first_sheet_rows
from tests.support.documents import workbook, workbook_from_xml

TEXTS = st.text(st.sampled_from("ab <&é\N{ROCKET}\t\n"))
LEGACY_FILE = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.none() | st.integers() | TEXTS, max_size=5), max_size=5))
def test_round_trip_preserves_cell_values(rows):
    rows = [[*row, "last"] for row in rows]
    expected = [
        [None if cell in (None, "") else str(cell) for cell in row] for row in rows
    ]
    assert first_sheet_rows(workbook(*rows)) == list(enumerate(expected, start=1))


def test_parses_all_cell_storage_formats():
    shared_strings = (
        "<si><r><t>jeni</t></r><r><t>s </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    rows_xml = """
        <row><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>a_b</v></c></row>
        <row><c t="s"><v>1</v></c><c/></row>
        <row r="7"><c r="B7"><v>6.50</v></c><c t="inlineStr"><is><t>x_x000D_</t></is></c></row>
        <row><c r="AB8"><v>12345678</v></c></row>"""
    assert first_sheet_rows(workbook_from_xml(rows_xml, shared_strings)) == [
        (1, ["jenis ", "a_b"]),
        (7, [None, "6.50", "x\r"]),
        (8, [None] * 27 + ["12345678"]),
    ]


# These files are intentionally corrupt.
CORRUPT_WORKBOOKS = {
    "empty": b"",
    "no archive": b"<html>gone</html>",
    "cut off": workbook(["a"])[:-30],
    "wrong checksum in another sheet": workbook(["a"]).replace(
        b"<v>99</v>", b"<v>98</v>"
    ),
    "broken XML": workbook_from_xml("<row>"),
    "unknown string": workbook_from_xml('<row><c t="s"><v>5</v></c></row>'),
    "impossible row": workbook_from_xml('<row r="99999999999"/>'),
}


@pytest.mark.parametrize("damage", CORRUPT_WORKBOOKS)
def test_corrupt_workbook_raises_unreadable_error(damage):
    with pytest.raises(UnreadableDocumentError):
        first_sheet_rows(CORRUPT_WORKBOOKS[damage])


def test_legacy_workbook_reports_missing_xlrd_dependency(monkeypatch):
    monkeypatch.setitem(sys.modules, "xlrd", None)
    with pytest.raises(UnreadableDocumentError, match="xlrd"):
        first_sheet_rows(LEGACY_FILE)


def test_legacy_workbook_preserves_numeric_precision(monkeypatch):
    values = [["kode", "kursi"], ["", ""], [12345678.0, 6.5]]
    sheet = SimpleNamespace(nrows=len(values), row_values=values.__getitem__)
    book = SimpleNamespace(sheet_by_index=[sheet].__getitem__)
    monkeypatch.setitem(
        sys.modules, "xlrd", SimpleNamespace(open_workbook=lambda **_: book)
    )
    assert first_sheet_rows(LEGACY_FILE) == [
        (1, ["kode", "kursi"]),
        (3, ["12345678", "6.5"]),
    ]
