from roster_analytics.election import NATIONAL, REGENCY
from roster_analytics.plans.matching.corrections import corrected_verdicts
from tests.support.documents import national_id, regency_id
from tests.support.tables import (
    assert_same_rows,
    crawl_time,
    run_reference_sql,
    write_tables,
)


def test_corrects_each_type_of_data_error(spark, tmp_path):
    aceh = national_id(1)
    regency = regency_id(320101)
    city = regency_id(327101)
    # The data errors in these records are synthetic.
    records = [
        (aceh, "Maju", "ACEH I", 1, "Withdrawn", "LAKI-LAKI", crawl_time(0)),
        *[(aceh, "Maju", "ACHE I", 1, "Adi", "laki - laki", crawl_time(1))] * 2,
        (aceh, "Majju", "ACHE I", 2, "Ani", "P", crawl_time(1)),
        (aceh, "Maju", "RIAU I", 3, "Eko", "L", crawl_time(1)),
        (regency, "MAJU", "KAB BOGOR 1", 1, "Dewi", " Perempuan", crawl_time(1)),
        (city, "Maju", "KOTA BOGOR 1", 1, "Budi", "-", crawl_time(1)),
        (national_id(2), None, None, 1, "Sri", "PEREMPUAN", crawl_time(1)),
    ]
    source_dir = write_tables(
        tmp_path,
        candidate_records=records,
        national_seats=[("ACEH I", "6"), ("ACEH I", "6"), ("RIAU I", "3"), (None, "9")],
        regency_seats=[
            ("JABAR", "3201", "KAB. BOGOR", "10"),
            ("JABAR", "3271", "KOTA BOGOR", "8"),
        ],
    )
    expected = [
        (aceh, "MAJU", NATIONAL, 3, 1, True, "ACEH I", 6, 0.5),
        (regency, "MAJU", REGENCY, 1, 1, True, "BOGOR 1", 10, 0.1),
        (city, "MAJU", REGENCY, 1, 0, False, "BOGOR 1", 8, 0.125),
        (national_id(2), None, NATIONAL, 1, 1, True, None, None, None),
    ]
    assert_same_rows(corrected_verdicts(spark, source_dir), expected)


def test_every_current_candidate_is_counted_once(spark, data_dir):
    rows = corrected_verdicts(spark, data_dir).collect()
    ballot_numbers = run_reference_sql("dedupe_candidates", data_dir)[
        "no_urut"
    ].drop_null()
    assert sum(row.candidates for row in rows) == len(ballot_numbers)
    assert len({(row.data_id, row.partai) for row in rows}) == len(rows)
