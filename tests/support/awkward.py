"""Synthetic input tables sampled from edge-case values."""

import random

from roster_analytics.election import NATIONAL, PROVINCIAL, REGENCY, SHEET_FOOTER
from tests.support.documents import (
    DISTRICT_HEADER,
    REGENCY_HEADER,
    body,
    national_id,
    payload_row,
    provincial_id,
    regency_id,
    seat_page,
    workbook,
)
from tests.support.tables import crawl_time

HOT_ID = national_id(1)
IDS = [
    *map(national_id, [1, 2, 3, "", "dprdkabko"]),
    *map(provincial_id, [1, 2, 3]),
    *map(regency_id, [101, 102, 201, 202, 301, 999]),
    "dcs-dprprov?x=1",
    "",
]
CODES = ["1", "2", "3", "4", "101", "102", "201", "202", "301", "dprdkabko", None]
TIERS = [NATIONAL, PROVINCIAL, REGENCY, REGENCY, "DPD", "dpr ri", "DPR RI ", None]
PROVINCES = ["UTARA", "Utara", "SELATAN", "ÉTAN", None]
PARTIES = [
    "Partai A",
    "PARTAI A",
    "Partai B",
    "Partai AB",
    "Partai A ",
    "Straße",
    "É",
    "",
    None,
]
DISTRICTS = [
    *["ACEH I", "ACEH II", "aceh i", "ACHE I", "ACEH 1", "ACÉH 1", "", None],
    *[
        "KAB BOGOR 1",
        "KOTA BOGOR 1",
        "KAB. BOGOR 2",
        "Kab Bogro 2",
        "KAB LIMA KOTA 1",
        "SOLOK 3",
    ],
]
AREAS = [
    "KAB. BOGOR",
    " KOTA BOGOR\xa0",
    "KAB. LIMA KOTA",
    "KAB, SOLOK",
    "KABUPATEN X",
    "",
    None,
]
NAMES = [
    *[
        "SITI RAHMAWATI",
        "Siti  Rahmawati, S.H.",
        "SITI RAHMAWATY",
        "SITI RAHMAWAT",
        "SITI RAHMAWA",
    ],
    *[
        "BUDI SANTOSO PUTRA",
        "BUDI\xa0SANTOSO PUTRA\t",
        "BUDI SANTOSO PUTERA",
        "RENÉ HARTAWAN",
    ],
    *[
        "RENE\N{COMBINING ACUTE ACCENT} HARTAWAN",
        "RENE HARTAWAN",
        "RENE HARTAWAN\N{ROCKET}",
    ],
    *[
        "AB",
        "ANI",
        "-",
        "12, S.E.",
        "",
        None,
        "PANJANG " * 150,
        "PANJANG " * 149 + "PANJONG",
    ],
]
GENDERS = [*["PEREMPUAN", "LAKI-LAKI", "LAKI - LAKI"] * 3, "Perempuan", "-", "", None]
NUMBERS = [*range(1, 8), *range(1, 8), 0, -1, None, 9_999_999_999, 2**63 - 1]
SEATS = [
    *["3", "4", "7", " 7\t", "6.0", "6.5", "7.5", "+5", "0", "-2"],
    *["-", "7 kursi", "", "1e1", None],
]
INVALID_BODIES = [
    *[
        None,
        "",
        "{oops",
        "{'data': []}",
        '{"data": []} x',
        "[]",
        '{"data": null}',
        '{"data": []}',
    ],
    body(payload_row(), None),
    body(payload_row(), []),
    body(payload_row(), "row"),
    body(payload_row()[:5]),
    body(payload_row(number="7.0")),
    body(payload_row(number=2**63)),
    body([*payload_row()[:4], 5, "PEREMPUAN"]),
]


def generate_edge_case_tables(seed=1):
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_long_seat_rows(*districts):
        rows = [
            (district, choice(SEATS), None)
            for district in districts
            for _ in range(choice([1, 2]))
        ]
        return add_duplicates(rows)

    def make_wide_seat_rows():
        rows = [
            (
                choice(PROVINCES),
                choice(["1", "2", "3", None]),
                area,
                *rng.choices(SEATS, k=9),
            )
            for area in AREAS
        ]
        return add_duplicates([*rows, (SHEET_FOOTER,) * 12])

    def make_district_rows():
        return add_duplicates(
            [(choice(CODES), choice(TIERS), "X", choice(PROVINCES)) for _ in range(90)]
        )

    header = ["Dapil", "JUMLAH KURSI", "Catatan"]
    return {
        "district_codes": make_district_rows(),
        "national_seats": make_long_seat_rows(
            "ACEH I", "\xa0ACEH II ", "ACEH I\t", "SOLOK 3", "", None
        ),
        "provincial_seats": make_long_seat_rows(
            "ACEH 1", "ACEH 2", "BOGOR 1", "ACEH I", None
        ),
        "regency_seats": make_wide_seat_rows(),
        "candidate_records": add_duplicates(_generate_records(rng)),
        "fetch_log": add_duplicates(_generate_fetches(rng)),
        "seat_pages": [
            (1, "national", "n", None),
            (
                2,
                "national",
                "n",
                seat_page(header, *make_long_seat_rows("ACEH I", "ACEH III", None)),
            ),
            (
                3,
                "provincial",
                "p",
                seat_page(header, *make_long_seat_rows("ACEH 1", "ACEH 2", "BOGOR 1")),
            ),
            (4, "provincial", "q", seat_page(["DAPIL", "KURSI"], ["ACEH 1", "3"])),
            (5, "other", "o", seat_page(header, ["ACEH 1", "3"])),
            (6, "national", "r", "<p>no table</p>"),
        ],
        "workbooks": [
            (1, "districts", "d", workbook(DISTRICT_HEADER, *make_district_rows())),
            (2, "districts", "d", workbook(DISTRICT_HEADER, ["1", NATIONAL])[:200]),
            (3, "regency", "w", workbook(REGENCY_HEADER, *make_wide_seat_rows())),
            (4, "regency", "x", workbook(REGENCY_HEADER[1:], *make_wide_seat_rows())),
            (5, "regency", "y", None),
            (6, "other", "z", workbook(DISTRICT_HEADER, ["77", NATIONAL])),
        ],
        "pages": [(1, "a", None), (2, "b", ""), (3, "c", "<p>a &lt; b<!--c--> <b>d")],
    }


def _generate_records(rng):
    choice = rng.choice
    rows = []
    for _ in range(700):
        data_id = HOT_ID if rng.random() < 1 / 3 else choice(IDS)
        timestamp = crawl_time(choice([-9, -2, -2, 9 if data_id == IDS[2] else -2]))
        candidate = (choice(NUMBERS), choice(NAMES), choice(GENDERS))
        rows.append(
            (data_id, choice(PARTIES), choice(DISTRICTS), *candidate, timestamp)
        )
    null_number_row = (
        IDS[1],
        "Tanpa Nomor",
        "ACEH II",
        None,
        "ANI",
        "PEREMPUAN",
        crawl_time(-2),
    )
    return [*rows, null_number_row]


def _generate_fetches(rng):
    def choose_non_null(values):
        return rng.choice([value for value in values if value is not None])

    def make_payload_row():
        return payload_row(
            *map(choose_non_null, [PARTIES, DISTRICTS, NUMBERS, NAMES, GENDERS])
        )

    ids = [*IDS[:-3], national_id(4)]
    payload_rows_by_id = {
        data_id: [make_payload_row() for _ in range(14)] for data_id in ids
    }
    rows = []
    for fetch_id in rng.sample(range(-20, 1000), 240):
        data_id = HOT_ID if rng.random() < 1 / 3 else choose_non_null(ids)
        fetched_at = crawl_time(
            choose_non_null([0, 0, 1, 4]),
            minutes=choose_non_null([0, 0, 3, 10, 20, 31, 59, 1439]),
        )
        offset = choose_non_null([0, 0, 0, 1, 5])
        valid_body = body(*payload_rows_by_id[data_id][offset : offset + 9])
        content = rng.choice(INVALID_BODIES) if rng.random() < 0.3 else valid_body
        status = rng.choice([200] * (0 if data_id == IDS[5] else 7) + [204, 503, None])
        error = "timed out" if status is None else None
        rows.append(
            (
                fetch_id,
                data_id,
                fetched_at,
                status,
                content,
                error,
                rng.choice([5, 80, None]),
            )
        )
    minutes = [0, 1, 2, 20, 50, 61, 62, 80, 81, 82]
    outage_rows = [
        (
            2000 + minute,
            data_id,
            crawl_time(3, minutes=minute),
            200 if minute == 61 else 503,
        )
        for data_id, minute in zip(ids, minutes)
    ]
    return rows + outage_rows
