import pytest

from roster_analytics.sources import documents
from roster_analytics.sources.workbook import first_sheet_rows
from tests.support.documents import workbook
from tests.support.tables import assert_same_rows

LAYOUT = documents.TableLayout(
    {"code": "Kode", "tier": "Jenis"}, optional={"name": "Nama"}
)
LONG_SHEET_ROW_NUMBERS = range(2, 1300)


@pytest.fixture(scope="module")
def blocks(spark):
    irregular_header = ["JENIS", None, "kode", "Kode", "z", "Z", "nama"]
    files = [
        workbook(irregular_header, ["DPD", 0, 1, 2, 3, 4, "A"], [5]),
        workbook(["kode", "jenis"], *([number] for number in LONG_SHEET_ROW_NUMBERS)),
        workbook(["kode ", "b", "a"], [1, None, 3]),
        workbook(),
        None,
    ]
    files_df = spark.createDataFrame(list(enumerate(files)), "id int, content binary")
    return documents.decode_documents(files_df, "content", first_sheet_rows)


def test_extracts_rows_by_header_across_blocks(blocks):
    expected = [(0, 2, "1", "DPD", "A"), (0, 3, None, "5", None)]
    expected += [
        (1, number, str(number), None, None) for number in LONG_SHEET_ROW_NUMBERS
    ]
    assert_same_rows(documents.extract_document_rows(blocks, LAYOUT), expected)


def test_header_validation_returns_one_result_per_document(blocks):
    expected = [
        (0, "ok", "", "NAMA|Z", None),
        (1, "ok", "", "", None),
        (2, "missing_headers", "JENIS|KODE", "A|B|KODE ", "no header JENIS|KODE"),
        (3, "missing_headers", "JENIS|KODE", "", "no header JENIS|KODE"),
        (4, "unreadable", None, None, "the document has no content"),
    ]
    assert_same_rows(documents.validate_headers(blocks, LAYOUT), expected)


def test_extracts_cells_with_unexpected_headers(blocks):
    cells_df = documents.extract_document_cells(blocks.filter("id >= 2"))
    assert_same_rows(cells_df, [(2, 2, 1, "KODE ", "1"), (2, 2, 3, "A", "3")])
