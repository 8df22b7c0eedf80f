"""Parse the documents and responses in a data directory with the brute-force reference parsers."""

from operator import itemgetter

from tests.support import brute_force
from tests.support.documents import DISTRICT_HEADER, REGENCY_HEADER
from tests.support.tables import (
    append_rows,
    run_reference_sql,
    read_stored_rows,
    write_tables,
)


def read_sheet_grids(folder, kind):
    files = (
        file for file in read_stored_rows(folder, "workbooks") if file["kind"] == kind
    )
    return [
        (file["file_id"], brute_force.parse_sheet_grid(file["file_bytes"]))
        for file in files
    ]


def read_page_grids(folder):
    return [
        (page["page_id"], page["kind"], brute_force.parse_page_grid(page["html"]))
        for page in read_stored_rows(folder, "seat_pages")
    ]


def district_rows(folder):
    return [
        (file_id, *row)
        for file_id, grid in read_sheet_grids(folder, "districts")
        for row in brute_force.table_rows(
            grid, DISTRICT_HEADER[:2], DISTRICT_HEADER[2:]
        )
    ]


def regency_rows(folder):
    return [
        (file_id, *row)
        for file_id, grid in read_sheet_grids(folder, "regency")
        for row in brute_force.table_rows(grid, REGENCY_HEADER)
    ]


def page_rows(folder):
    headers = ["DAPIL", "JUMLAH KURSI"], ["PROVINSI"]
    return [
        (page_id, row_number, kind, province, district, seats)
        for page_id, kind, grid in read_page_grids(folder)
        for row_number, district, seats, province in brute_force.table_rows(
            grid, *headers
        )
    ]


def write_as_row_tables(source_dir, target_dir):
    """Write the rows that a refresh of `source_dir` should parse as tables in `target_dir`."""
    seat_rows = page_rows(source_dir)
    folder = write_tables(
        target_dir,
        district_codes=[row[2:] for row in district_rows(source_dir)],
        regency_seats=[row[2:] for row in regency_rows(source_dir)],
        national_seats=[row[4:] for row in seat_rows if row[2] == "national"],
        provincial_seats=[row[4:] for row in seat_rows if row[2] == "provincial"],
    )
    requested_ids = set(run_reference_sql("request_ids", folder)["data_id"].to_pylist())
    fetch_log = sorted(
        read_stored_rows(source_dir, "fetch_log"),
        key=itemgetter("fetched_at", "fetch_id"),
    )
    latest_fetches = {
        fetch["data_id"]: fetch
        for fetch in fetch_log
        if fetch["data_id"] in requested_ids
    }
    records = [
        (data_id, *record, fetch["fetched_at"])
        for data_id, fetch in latest_fetches.items()
        for record in brute_force.records(fetch["http_status"], fetch["body"])
    ]
    append_rows(folder, "candidate_records", records)
    return folder
