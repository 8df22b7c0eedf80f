"""End-to-end report tests on a small election with hand-calculated expected results."""

import pytest

from roster_analytics.election import NATIONAL, PROVINCIAL, REGENCY, SHEET_FOOTER
from roster_analytics.plans.refresh.chain import refresh_from_rows
from roster_analytics.plans.refresh.monitoring import coverage_check
from roster_analytics.plans.refresh.report import (
    report_from_published,
    representation_report,
)
from roster_analytics.plans.refresh.seats import district_seats
from tests.support.documents import national_id, provincial_id, regency_id
from tests.support.tables import (
    assert_same_rows,
    crawl_time,
    read_stored_rows,
    write_tables,
)

# Gender codes for each candidate list in ballot order: L = male, P = female, - = unspecified.
LISTS = [
    (national_id(1), "a", "ACEH I", "LLLLLPP"),
    (national_id(1), "B", "ACEH I", "PPP"),
    (provincial_id(1), "A", "ACEH 1", "LLLLLLLPPP"),
    (regency_id(1), "A", "KAB BOGOR 1", "LLP"),
    (regency_id(2), "a", "KOTA BOGOR 1", "L"),
    (regency_id(3), "A", "KAB LIMA PULUH KOTA 1", "PP-"),
    (regency_id(4), "B", "KAB. BOGOR 2", "L"),
    (regency_id(5), "B", "BOGOR 9", "P"),
]
EXPECTED_REPORT = [
    ("A", NATIONAL, "ACEH I", 7, 5, 2, 7, 1.0, 2.1, 3.0, 0.0),
    ("B", NATIONAL, "ACEH I", 3, 0, 3, 7, 3 / 7, 0.9, 1.0, 3.0),
    ("A", PROVINCIAL, "ACEH 1", 10, 7, 3, 11, 10 / 11, 3.0, 3.0, 1.0),
    ("A", REGENCY, "BOGOR 1", 4, 3, 1, 10, 0.4, 1.2, 2.0, 0.0),
    ("A", REGENCY, "BOGOR 1", 4, 3, 1, 8, 0.5, 1.2, 2.0, 0.0),
    ("A", REGENCY, "LIMA PULUH KOTA 1", 3, 0, 2, 5, 0.6, 0.9, 1.0, 2.0),
    ("B", REGENCY, "KAB. BOGOR 2", 1, 1, 0, None, None, 0.3, 1.0, 0.0),
    ("B", REGENCY, "BOGOR 9", 1, 0, 1, 0, None, 0.3, 1.0, 1.0),
]


@pytest.fixture(scope="module")
def election(tmp_path_factory):
    gender_labels = {"L": "LAKI - LAKI", "P": "PEREMPUAN", "-": "-"}
    return write_tables(
        tmp_path_factory.mktemp("election"),
        district_codes=[
            ("1", NATIONAL),
            ("1", NATIONAL),
            ("1", PROVINCIAL),
            ("11", "DPD"),
        ],
        national_seats=[
            (" ACEH I ", "7"),
            ("ACEH II\xa0", "6.0"),
            ("ACEH", None),
            ("RIAU", "-"),
        ],
        provincial_seats=[("ACEH 1", "11")],
        regency_seats=[
            ("JAWA BARAT", "3201", "KAB. BOGOR", "10", "9", *[None] * 6, "0"),
            ("JAWA BARAT", "3271", " KOTA BOGOR ", "8"),
            ("SUMATERA BARAT", "1307", "KAB. LIMA PULUH KOTA", "5"),
            (None, "9999", "KAB. CONTOH", "4"),
            (SHEET_FOOTER,) * 4,
        ],
        candidate_records=[
            (
                data_id,
                party,
                district,
                number,
                "Calon",
                gender_labels[gender],
                crawl_time(),
            )
            for data_id, party, district, genders in LISTS
            for number, gender in enumerate(genders, start=1)
        ],
    )


def test_representation_report_matches_expected_rows(spark, election):
    assert_same_rows(representation_report(spark, election), EXPECTED_REPORT)


def test_quarantines_invalid_seat_cells_and_custom_footer(spark, election, tmp_path):
    expected = [
        (NATIONAL, "ACEH I", 7),
        (NATIONAL, "ACEH II", 6),
        (PROVINCIAL, "ACEH 1", 11),
        (REGENCY, "LIMA PULUH KOTA 1", 5),
    ]
    assert_same_rows(
        district_seats(spark, election, tmp_path, footer="JAWA BARAT"), expected
    )
    reasons = sorted(
        row["reason"] for row in read_stored_rows(tmp_path, "quarantine/seat_cells")
    )
    assert reasons == ["footer"] * 4 + ["invalid"] * 2 + ["no_province"]


def test_report_reruns_from_published_tables_with_different_share(
    spark, election, tmp_path
):
    assert_same_rows(refresh_from_rows(spark, election, tmp_path), EXPECTED_REPORT)
    report_df = report_from_published(spark, tmp_path, tmp_path, share="0.5")
    assert report_df.filter("dapil = 'ACEH 1'").first()[-3:] == (5.0, 5.0, 0.0)
    assert len(read_stored_rows(tmp_path, "report")) == len(EXPECTED_REPORT)


def test_coverage_check_logs_warning(spark, election, caplog):
    assert_same_rows(coverage_check(spark, election), [(7, 2, 5)])
    assert "seen: 7, requests expected: 2, diff: 5" in caplog.text
