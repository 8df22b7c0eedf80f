"""Test the document and response decoding jobs against independent reference decoders."""

import pytest

from roster_analytics.plans.audits.source_files import source_header_audit
from roster_analytics.plans.refresh import documents
from roster_analytics.plans.refresh.responses import extract_candidates
from tests.support import brute_force, decoded
from tests.support.documents import DISTRICT_HEADER, REGENCY_HEADER, seat_page, workbook
from tests.support.tables import assert_same_rows, run_reference_sql, read_stored_rows

READERS = {
    "district_workbooks": (documents.read_district_workbooks, decoded.district_rows),
    "regency_workbooks": (documents.read_regency_workbooks, decoded.regency_rows),
    "seat_pages": (documents.read_seat_pages, decoded.page_rows),
}


@pytest.mark.parametrize("name", READERS)
def test_document_rows_match_reference_decoder(spark, data_dir, name):
    job, reference_decoder = READERS[name]
    assert reference_decoder(data_dir)
    assert_same_rows(job(spark, data_dir), reference_decoder(data_dir))


@pytest.mark.parametrize(
    ("name", "unusable"),
    [
        ("district_workbooks", {2}),
        ("regency_workbooks", {4, 5}),
        ("seat_pages", {1, 4, 6}),
    ],
)
def test_unusable_documents_are_quarantined(
    spark, awkward_dir, tmp_path, name, unusable
):
    READERS[name][0](spark, awkward_dir, tmp_path)
    reasons = {
        row["doc_id"]: row["reason"]
        for row in read_stored_rows(tmp_path, f"quarantine/{name}")
    }
    assert reasons.keys() == unusable
    assert all(reasons.values())


def test_reads_workbooks_from_directory(spark, tmp_path):
    for code in (1, 2):
        (tmp_path / f"{code}.xlsx").write_bytes(
            workbook(DISTRICT_HEADER, [code, "DPD"])
        )
    (tmp_path / "notes.txt").write_text("no workbook")
    df = documents.read_district_workbooks(spark, str(tmp_path), from_files=True)
    assert_same_rows(df.select("row_no", "kode_dapil"), [(2, "1"), (2, "2")])
    assert df.select("file_id").distinct().count() == 2


def test_page_kind_is_inferred_from_directory_name(spark, tmp_path):
    for kind in ("national", "provincial"):
        (tmp_path / kind).mkdir()
        (tmp_path / kind / "1.html").write_text(
            seat_page(["dapil", "jumlah kursi"], ["X", "3"])
        )
    df = documents.read_seat_pages(spark, str(tmp_path), from_files=True).drop(
        "page_id"
    )
    assert_same_rows(
        df, [(1, "national", None, "X", "3"), (1, "provincial", None, "X", "3")]
    )


def test_header_audit(spark, data_dir):
    def audit_headers(grid, required):
        if grid is None:
            return "unreadable", None, None
        found, required = brute_force.get_header_columns(grid).keys(), {
            name.upper() for name in required
        }
        missing = "|".join(sorted(required - found))
        extra = "|".join(sorted(found - required))
        return "missing_headers" if missing else "ok", missing, extra

    required = {"districts": DISTRICT_HEADER[:2], "regency": REGENCY_HEADER}
    expected = [
        ("workbooks", file_id, *audit_headers(grid, headers))
        for kind, headers in required.items()
        for file_id, grid in decoded.read_sheet_grids(data_dir, kind)
    ] + [
        ("seat_pages", page_id, *audit_headers(grid, ["DAPIL", "JUMLAH KURSI"]))
        for page_id, _, grid in decoded.read_page_grids(data_dir)
    ]
    assert_same_rows(source_header_audit(spark, data_dir), expected)


def test_extracts_html_text_nodes(spark, data_dir):
    expected = [
        (page["page_id"], node_index, text)
        for page in read_stored_rows(data_dir, "pages")
        for node_index, text in enumerate(brute_force.text_nodes(page["html"] or ""))
    ]
    assert_same_rows(documents.html_text_nodes(spark, data_dir), expected)


def test_extracts_candidates_and_quarantines_malformed_responses(
    spark, data_dir, tmp_path
):
    fetches = {
        fetch["fetch_id"]: fetch for fetch in read_stored_rows(data_dir, "fetch_log")
    }
    expected = [
        (fetch_id, row_no, fetch["data_id"], fetch["fetched_at"], *record)
        for fetch_id, fetch in fetches.items()
        for row_no, record in enumerate(
            brute_force.records(fetch["http_status"], fetch["body"]), 1
        )
    ]
    assert_same_rows(extract_candidates(spark, data_dir, tmp_path), expected)

    outcomes = run_reference_sql("response_outcomes", data_dir).to_pylist()
    malformed = [
        row["fetch_id"]
        for row in outcomes
        if row["outcome"] in ("no_data", "malformed")
    ]
    quarantine = read_stored_rows(tmp_path, "quarantine/responses")
    assert (
        sorted(row["fetch_id"] for row in quarantine if row["reason"])
        == sorted(malformed)
        != []
    )
