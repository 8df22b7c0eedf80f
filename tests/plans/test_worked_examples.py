"""Small test cases with hand-calculated results, covering nulls, ties and duplicate rows."""

from datetime import date

import pytest

from roster_analytics.catalog import JOBS
from roster_analytics.election import MALE, NATIONAL, REGENCY, FEMALE
from tests.support.documents import body, national_id, payload_row, regency_id
from tests.support.tables import assert_same_rows, crawl_time, write_tables

ONE, TWO, THREE, FOUR = map(national_id, range(1, 5))
GENDERS = {"M": MALE, "W": FEMALE, "w": "Perempuan", "-": None}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def make_list_records(
    data_id, party, genders, ballot_numbers=None, district="D", day=0
):
    """Build one candidate record per code in `genders`, numbered from 1 by default."""
    candidates = zip(ballot_numbers or range(1, len(genders) + 1), genders)
    return [
        (data_id, party, district, n, "Calon", GENDERS[g], crawl_time(day))
        for n, g in candidates
    ]


def make_fetch(fetch_id, data_id, fetched_at, *candidates):
    """Build a successful fetch log row from (party, ballot number, name, gender) tuples."""
    rows = (payload_row(party, "D", *fields) for party, *fields in candidates)
    return fetch_id, data_id, fetched_at, 200, body(*rows)


def make_fetched_candidates(party, genders):
    return [
        (party, number, "Calon", GENDERS[gender])
        for number, gender in enumerate(genders, 1)
    ]


def test_women_placement_check(run):
    records = [
        *make_list_records(ONE, "a", "MMMMWMMM"),
        *make_list_records(ONE, "B", "MMMWMMw", [1, 2, 3, 3, 4, 5, 6]),
        *make_list_records(ONE, None, "WWM", [None, 0, 2]),
        *make_list_records(TWO, "A", "W", [None]),
    ]
    expected = [
        (ONE, "A", False, 2, 1, 1, 5),
        (ONE, "B", False, 2, 1, 2, 3),
        (ONE, None, True, 0, 0, None, None),
    ]
    assert_same_rows(run("women_placement_check", candidate_records=records), expected)


def test_ballot_number_audit(run):
    records = [
        *make_list_records(ONE, "A", "MMM"),
        *make_list_records(ONE, "A", "MMM", day=1),
        *make_list_records(ONE, "b", "MM") + make_list_records(ONE, "B", "MM"),
        *make_list_records(ONE, None, "MMMMMM", [None, 0, -1, 2, 2, 10**12]),
        *make_list_records(TWO, "A", "M", [None]),
    ]
    expected = [
        (ONE, crawl_time(), "B", 4, 0, 0, 2, 0),
        (ONE, crawl_time(), None, 6, 1, 2, 1, 10**12 - 2),
        (TWO, crawl_time(), "A", 1, 1, 0, 0, 0),
    ]
    assert_same_rows(run("ballot_number_audit", candidate_records=records), expected)


def test_candidate_changes(run):
    def make_record(name, number, gender, day=1, data_id=ONE):
        return data_id, "a", "D", number, name, gender, crawl_time(day)

    records = [
        make_record("Earlier", 1, MALE, day=0),
        *[make_record("Same", 1, "LAKI - LAKI")] * 2,
        make_record("Same", None, FEMALE),
        make_record("Moved", None, MALE),
        make_record("Both", 3, None),
        make_record("Gone", 4, FEMALE),
        make_record(None, 5, MALE),
        make_record("Tied", 1, MALE, day=2, data_id=TWO),
    ]
    candidates = [
        ("A", 1, "Same", MALE),
        ("A", 2, "Moved", MALE),
        ("A", 9, "Both", FEMALE),
    ]
    log = [
        *[
            make_fetch(
                2,
                ONE,
                crawl_time(2),
                *candidates,
                ("A", 6, "New", FEMALE),
                ("A", 6, "New", MALE)
            )
        ]
        * 2,
        make_fetch(1, ONE, crawl_time(2), ("A", 1, "Superseded", MALE)),
        make_fetch(3, ONE, crawl_time(3)),
        make_fetch(4, TWO, crawl_time(2), ("A", 1, "Not later", MALE)),
        make_fetch(5, THREE, crawl_time(2), ("A", 1, "Never stored", MALE)),
    ]
    expected = [
        (ONE, "A", "Moved", "moved", None, 2, MALE, MALE),
        (ONE, "A", "Both", "gender", 3, 9, None, FEMALE),
        (ONE, "A", "Gone", "removed", 4, None, FEMALE, None),
        (ONE, "A", "New", "added", None, 6, None, MALE),
    ]
    assert_same_rows(
        run("candidate_changes", candidate_records=records, fetch_log=log), expected
    )


def test_verdict_changes(run):
    records = [
        *make_list_records(ONE, "A", "WWW", day=0),
        *make_list_records(ONE, "a", "WMMM", [1, 2, 2, 2], day=1),
        *make_list_records(ONE, "B", "W", day=1),
        *make_list_records(ONE, "C", "W", [None], day=1),
        *make_list_records(ONE, None, "M", day=1),
        *make_list_records(TWO, "A", "M", day=2),
    ]
    candidates = [
        *make_fetched_candidates("A", "WWWMMMMMMM"),
        *make_fetched_candidates("B", "WM"),
        *make_fetched_candidates("C", "w"),
    ]
    log = [
        *[make_fetch(2, ONE, crawl_time(2), *candidates)] * 2,
        make_fetch(1, ONE, crawl_time(2), *make_fetched_candidates("A", "M")),
        make_fetch(3, TWO, crawl_time(2), *make_fetched_candidates("A", "W")),
    ]
    expected = [
        (ONE, "A", 4, 1, "fails", 10, 3, "complies"),
        (ONE, "C", 0, 1, "absent", 1, 0, "fails"),
        (ONE, None, 1, 0, "fails", 0, 0, "absent"),
    ]
    assert_same_rows(
        run("verdict_changes", candidate_records=records, fetch_log=log), expected
    )


def test_ballot_slot_history(run):
    ani = ("a", 1, "Ani", FEMALE)
    budi = ("A", 1, "Budi", MALE)
    citra = ("A", 2, "Citra", FEMALE)
    log = [
        make_fetch(5, ONE, crawl_time(4), ani, citra),
        *[make_fetch(1, ONE, crawl_time(1), ani, citra)] * 2,
        make_fetch(2, ONE, crawl_time(2), ani, budi),
        make_fetch(3, ONE, crawl_time(2), budi),
        (4, ONE, crawl_time(3), None, None),
    ]
    expected = [
        (ONE, "A", 1, 1, "Ani", FEMALE, crawl_time(1), crawl_time(2), 2),
        (ONE, "A", 1, 3, "Budi", MALE, crawl_time(2), crawl_time(4), 1),
        (ONE, "A", 1, 5, "Ani", FEMALE, crawl_time(4), None, 1),
        (ONE, "A", 2, 1, "Citra", FEMALE, crawl_time(1), crawl_time(2), 1),
        (ONE, "A", 2, 5, "Citra", FEMALE, crawl_time(4), None, 1),
    ]
    assert_same_rows(run("ballot_slot_history", fetch_log=log), expected)


def test_daily_compliance_trend(run):
    end_of_day = crawl_time(1, microseconds=-1)
    log = [
        *[
            make_fetch(
                1,
                ONE,
                end_of_day,
                *make_fetched_candidates("a", "WM"),
                *make_fetched_candidates("B", "M")
            )
        ]
        * 2,
        make_fetch(2, TWO, crawl_time(0), *make_fetched_candidates("A", "MMMW")),
        (3, ONE, crawl_time(1), None, None),
        make_fetch(5, ONE, crawl_time(3), *make_fetched_candidates("A", "M")),
        make_fetch(4, ONE, crawl_time(3), *make_fetched_candidates("C", "W")),
    ]
    expected = [
        (date(2025, 9, 1), "A", 2, 1, 6, 2),
        (date(2025, 9, 1), "B", 1, 0, 1, 0),
        (date(2025, 9, 2), "A", 2, 1, 6, 2),
        (date(2025, 9, 2), "B", 1, 0, 1, 0),
        (date(2025, 9, 4), "A", 2, 0, 5, 1),
    ]
    assert_same_rows(run("daily_compliance_trend", fetch_log=log), expected)


def test_quota_rule_sweep(run):
    records = [
        *make_list_records(ONE, "A", "WMMMM"),
        *make_list_records(ONE, None, "MM") * 2,
        *make_list_records(TWO, "A", "W", [None]),
    ]
    sweep_df = run("quota_rule_sweep", candidate_records=records)
    expected = [
        (NATIONAL, 10, "up", 2, 1, 1),
        (NATIONAL, 10, "half_up", 2, 2, 0),
        (NATIONAL, 10, "down", 2, 2, 0),
        (NATIONAL, 30, "up", 2, 0, 3),
        (NATIONAL, 30, "half_up", 2, 0, 2),
        (NATIONAL, 30, "down", 2, 1, 1),
    ]
    assert_same_rows(sweep_df.filter("share_pct IN (10, 30)"), expected)
    assert sweep_df.count() == 30


def test_uncontested_districts(run):
    provinces = [(1, "P"), (1, "P"), (2, "Q"), (2, None), (2, "P"), (3, "P"), (4, None)]
    codes = [(str(code), NATIONAL, "D", province) for code, province in provinces]
    party_lists = [
        (ONE, "a"),
        (ONE, "A"),
        (ONE, "B"),
        (TWO, "A"),
        (THREE, None),
        (FOUR, "C"),
    ]
    records = [
        row
        for data_id, party in party_lists
        for row in make_list_records(data_id, party, "M")
    ]
    expected = [
        ("B", TWO, "P", NATIONAL, 1, 1),
        ("A", THREE, "P", NATIONAL, 2, 0),
        ("B", THREE, "P", NATIONAL, 1, 0),
    ]
    uncontested_df = run(
        "uncontested_districts", candidate_records=records, district_codes=codes
    )
    assert_same_rows(uncontested_df, expected)


def test_pooled_verdict_errors(run):
    regency, city, other = map(regency_id, (1, 2, 3))
    records = [
        *make_list_records(regency, "a", "WWM", district="KAB X 1"),
        *make_list_records(city, "A", "MM", [1, 1], district="KOTA X 1"),
        *make_list_records(other, "A", "M", [None], district="X 1"),
        *make_list_records(regency, None, "W", district=None),
        *make_list_records(city, None, "MM-", district=None),
        *make_list_records(ONE, "A", "M", district="X 1"),
    ]
    expected = [
        (city, "A", "X 1", REGENCY, 2, 0, False, 5, 2, 3),
        (regency, None, None, REGENCY, 1, 1, True, 4, 1, 2),
    ]
    assert_same_rows(run("pooled_verdict_errors", candidate_records=records), expected)
