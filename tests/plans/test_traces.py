"""Tests for the trace, input profile and input preview jobs that have no reference SQL."""

import json
from collections import Counter

import pytest

from roster_analytics.plans.refresh.monitoring import preview_inputs, profile_inputs
from roster_analytics.plans.traces import responses, seats
from tests.support import brute_force, decoded
from tests.support.documents import REGENCY_HEADER, body, payload_row
from tests.support.tables import (
    assert_same_rows,
    crawl_time,
    read_stored_rows,
    write_tables,
)

ROWS = [payload_row(name=" Ani"), payload_row(number="7.0"), ["short"]]


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    fetch = (1, "a", crawl_time(), 200, body(*ROWS))
    log = [
        fetch,
        fetch,
        (2, "a", crawl_time(), 503, body(*ROWS)),
        (3, "b", crawl_time(), 200, "{oops"),
    ]
    return write_tables(tmp_path_factory.mktemp("log"), fetch_log=log)


def test_returns_raw_payloads_and_rows_without_duplicates(spark, log_dir):
    assert responses.response_payloads(spark, log_dir).collect() == [(1, "a", ROWS)]
    expected = [
        (1, "a", row_number, cells) for row_number, cells in enumerate(ROWS, start=1)
    ]
    assert sorted(responses.response_rows(spark, log_dir).collect()) == expected


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (responses.district_readings, [(2, " ACEH I", "ACEH I")]),
        (responses.name_readings, [(1, " Ani\n", "Ani"), (1, "Calon\n", "Calon")]),
        (responses.ballot_readings, [(1, "1", 1), (1, "7.0", None)]),
    ],
)
def test_field_traces_include_raw_and_parsed_values(spark, log_dir, job, expected):
    assert_same_rows(job(spark, log_dir).drop("markup"), expected)


def non_empty_cells(document_id, grid, to_column_number):
    (_, header), *rows = sorted((grid or {0: {}}).items())
    return [
        (
            document_id,
            row_number,
            to_column_number(column),
            header.get(column, "").upper() or None,
            text,
        )
        for row_number, cells in rows
        for column, text in cells.items()
        if text
    ]


def test_workbook_cells(spark, data_dir):
    expected = []
    for file in read_stored_rows(data_dir, "workbooks"):
        grid = brute_force.parse_sheet_grid(file["file_bytes"])
        expected += non_empty_cells(
            file["file_id"], grid, lambda letter: ord(letter) - ord("A") + 1
        )
    assert_same_rows(seats.workbook_cells(spark, data_dir), expected)


def test_page_table_cells(spark, data_dir):
    expected = []
    for page_id, _, grid in decoded.read_page_grids(data_dir):
        expected += non_empty_cells(page_id, grid, lambda index: index + 1)
    assert_same_rows(seats.page_table_cells(spark, data_dir), expected)


def test_regency_sheet_uses_workbook_headers(spark, awkward_dir):
    sheet_df = seats.regency_sheet(spark, awkward_dir)
    assert sheet_df.columns == REGENCY_HEADER
    assert_same_rows(
        sheet_df,
        [row.values() for row in read_stored_rows(awkward_dir, "regency_seats")],
    )


def test_input_profiles_count_rows_and_nulls(spark, awkward_dir):
    for profile in profile_inputs(spark, awkward_dir).collect():
        values = [
            row[profile.column_name]
            for row in read_stored_rows(awkward_dir, profile.stage)
        ]
        assert (profile.row_count, profile.null_count) == (
            len(values),
            values.count(None),
        )


def test_input_previews_return_first_sorted_rows_per_table(spark, awkward_dir):
    previews = sorted(preview_inputs(spark, awkward_dir, rows=3).collect())
    assert list(Counter(row.stage for row in previews).values()) == [3] * 5
    stored_rows = read_stored_rows(awkward_dir, "national_seats")
    stored_rows.sort(
        key=lambda row: [(value is None, value or "") for value in row.values()]
    )
    preview_rows = [
        json.loads(row.content) for row in previews if row.stage == "national_seats"
    ]
    assert [dict.fromkeys(stored_rows[0]) | row for row in preview_rows] == stored_rows[
        :3
    ]


def test_trimmed_area_names_counts_rows_per_raw_name(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        national_seats=[(" HEADING ", None), ("A", "3"), (None, "3")],
        provincial_seats=[("A", "-")],
        regency_seats=[("P", "1", "KAB. X\xa0", "3", "4", "5"), (None, None, "\tY ")],
    )
    expected = [
        (" HEADING ", 1, "HEADING"),
        ("A", 2, "A"),
        (None, 1, None),
        ("KAB. X\xa0", 1, "KAB. X"),
        ("\tY ", 1, "\tY"),
    ]
    assert_same_rows(seats.trimmed_area_names(spark, source_dir), expected)
