import pytest

from roster_analytics.sources.documents import UnreadableDocumentError
from roster_analytics.sources.html_table import first_table_rows


def parse_cells(markup, compact=False):
    return [row for _, row in first_table_rows(markup.encode(), compact)]


def test_expands_rowspan_and_colspan():
    markup = """<table>
        <tr><td rowspan=2 colspan="2">a<td>b<td ROWSPAN='0'>c
        <tr><td>d
        <tr><td title="colspan=3" colspan=x>e
    </table>"""
    assert parse_cells(markup) == [
        ["a", "a", "b", "c"],
        ["a", "a", "d", "c"],
        ["e", None, None, "c"],
    ]


def test_strips_markup_and_normalizes_whitespace():
    markup = "<TABLE><TH> Jumlah\n<b>Kur</b>si<!-- x -->&nbsp;</TH>stray<TD>&nbsp;<td>a &amp; b"
    assert parse_cells(markup) == [["Jumlah Kursi", None, "a & b"]]


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1"])
def test_decodes_utf8_and_latin1(encoding):
    assert first_table_rows("<table><td>\xa0É".encode(encoding)) == [(0, ["É"])]


def test_parses_only_first_table_outside_comments_and_scripts():
    ignored_markup = "<!-- <table><td>x --><script>'<table><td>y'</script>"
    assert parse_cells(
        ignored_markup + "<table><caption>c</caption><td>a</table><table><td>z</table>"
    ) == [["a"]]


def test_nested_table_is_flattened_into_parent_cell():
    assert parse_cells("<table><td>a<table><tr><td>b</table>c<td>d<tr><td>e") == [
        ["abc", "d"],
        ["e"],
    ]


def test_empty_rows_preserve_row_numbering():
    rows = first_table_rows(b"<table><thead><th>a</thead><tr></tr><tbody><td>b</table>")
    assert rows == [(0, ["a"]), (1, []), (2, ["b"])]


def test_page_without_table_raises_unreadable_document_error():
    with pytest.raises(UnreadableDocumentError):
        first_table_rows(b"<p>later<!-- <table> -->")


@pytest.mark.parametrize("width", [1001, 10**7, 10**30])
def test_compact_mode_preserves_header_alignment_with_large_colspan(width):
    markup = f"<table><td colspan={width}>a<td>b<tr><td colspan={width - 1}>c<td>d<td>e"
    assert parse_cells(markup, compact=True) == [["a", "a", "b"], ["c", "d", "e"]]


def test_large_colspan_is_fully_expanded():
    assert parse_cells("<table><td colspan=1001>a<td>b") == [["a"] * 1001 + ["b"]]


def test_large_rowspan_is_fully_expanded():
    rows = parse_cells("<table><td rowspan=70000>a" + "<tr><td>b" * 70_000)
    assert rows[-2:] == [["a", "b"], ["b"]]
