"""End-to-end tests of the refresh pipeline: its three output tables, resuming and downloads."""

import pytest
from pyspark.sql import functions as F

from roster_analytics.election import NATIONAL
from roster_analytics.plans.refresh.chain import (
    candidates_from_sources,
    full_refresh,
    refresh_from_addresses,
    seats_from_documents,
)
from roster_analytics.plans.refresh.crawling import (
    download_documents,
    download_sources,
    fetch_responses,
)
from roster_analytics.plans.refresh.responses import extract_candidates
from roster_analytics.sources.publishing import (
    PROFILE_FILE,
    Publisher,
    RejectedInputError,
    settings_key,
)
from roster_analytics.sources.sites import LiveSite
from tests.support.awkward import generate_edge_case_tables
from tests.support.decoded import write_as_row_tables
from tests.support.documents import (
    DISTRICT_HEADER,
    body,
    national_id,
    payload_row,
    seat_page,
    workbook,
)
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    crawl_time,
    run_reference_sql,
    get_executed_plan,
    read_stored_rows,
    write_tables,
)

REFERENCE_QUERIES = {
    "seats": "district_seats",
    "candidates": "clean_candidates",
    "report": "representation_report",
}


def assert_published(output, source, scratch_dir):
    row_tables_dir = write_as_row_tables(source, scratch_dir)
    for table, query_name in REFERENCE_QUERIES.items():
        published = [row.values() for row in read_stored_rows(output, table)]
        assert published
        assert_same_rows(published, run_reference_sql(query_name, row_tables_dir))


def list_data_files(directory):
    return set(directory.rglob("part-*"))


def test_full_refresh_matches_reference_queries(spark, data_dir, tmp_path, caplog):
    output = tmp_path / "output"
    report = full_refresh(spark, data_dir, output)
    assert_published(output, data_dir, tmp_path / "expected")
    assert Publisher(spark, output).profile("report")["row_count"] == report.count()
    assert {
        row["doc_id"] for row in read_stored_rows(output, "quarantine/seat_cells")
    } - {None}
    assert "requests expected" in caplog.text


@pytest.mark.parametrize("stage", ["rows/seat_pages", "decoded_responses", "report"])
def test_interrupted_refresh_resumes(spark, awkward_dir, tmp_path, monkeypatch, stage):
    output = tmp_path / "output"
    original_publish = Publisher.publish
    stage_dir = output / f"{stage}.parquet"

    def interrupt_publish(publisher, name, table):
        if name != stage:
            return original_publish(publisher, name, table)
        original_publish(publisher, name, table.limit(1))
        (stage_dir / PROFILE_FILE).unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Publisher, "publish", interrupt_publish)
        full_refresh(spark, awkward_dir, output)
    completed_files = list_data_files(output) - list_data_files(stage_dir)

    full_refresh(spark, awkward_dir, output)
    assert completed_files and completed_files <= list_data_files(output)
    assert_published(output, awkward_dir, tmp_path / "expected")


@pytest.mark.parametrize(
    ("job", "complaint"),
    [
        (full_refresh, "invalid seat cell.*doc_id"),
        (extract_candidates, "malformed.*kode_dapil="),
    ],
)
def test_strict_mode_reports_invalid_input_and_publishes_nothing(
    spark, awkward_dir, tmp_path, job, complaint
):
    with pytest.raises(RejectedInputError, match=complaint):
        job(spark, awkward_dir, tmp_path, strict=True)
    assert not any(
        map(
            Publisher(spark, tmp_path).profile,
            [*REFERENCE_QUERIES, "extracted_candidates"],
        )
    )


def test_new_document_recomputes_only_downstream_tables(spark, tmp_path):
    source = write_tables(tmp_path / "source", **generate_edge_case_tables())
    output = tmp_path / "output"
    full_refresh(spark, source, output)
    candidate_files = list_data_files(output / "candidates.parquet")

    page = seat_page(["DAPIL", "JUMLAH KURSI"], ["ACEH II", "12"])
    append_rows(source, "seat_pages", [(9, "national", "new", page)])
    assert full_refresh(spark, source, output).filter("jumlah_kursi = 12").count() > 0
    assert list_data_files(output / "candidates.parquet") == candidate_files
    assert_published(output, source, tmp_path / "expected")


def test_live_site_is_refetched_only_for_new_crawl_name(spark, tmp_path):
    sheet = workbook(DISTRICT_HEADER, [1, NATIONAL], [2, NATIONAL])
    source = write_tables(tmp_path / "source", workbooks=[(1, "districts", "d", sheet)])

    def fetch_candidate_names(crawl_name, current_name):
        responses = {
            "site/"
            + national_id(1): (200, body(payload_row(name=current_name)).encode())
        }
        site = LiveSite(
            "site/", transport=lambda url, _: responses.get(url, (404, b""))
        )
        options = {"site": site, "crawl_name": crawl_name}
        candidates = candidates_from_sources(
            spark, source, tmp_path / "output", **options
        )
        return [row.nama for row in candidates.collect()]

    assert fetch_candidate_names("monday", "Ani") == ["Ani"]
    assert fetch_candidate_names("monday", "Dewi") == ["Ani"]
    assert fetch_candidate_names("tuesday", "Dewi") == ["Dewi"]
    with pytest.raises(ValueError):
        fetch_candidate_names("", "Dewi")


def test_fetch_rerun_preserves_stored_outcomes(spark, tmp_path):
    log = [(1, national_id(1), crawl_time(), 503, "é")]
    source = write_tables(
        tmp_path / "source", district_codes=[("1", NATIONAL)], fetch_log=log
    )
    fetch_responses(spark, source, tmp_path)

    append_rows(source, "district_codes", [("2", NATIONAL)])
    append_rows(source, "fetch_log", [(2, national_id(1), crawl_time(1), 200, "later")])
    expected = [
        (national_id(1), 503, None, 2, False),
        (national_id(2), None, "not recorded", None, False),
    ]
    assert_same_rows(fetch_responses(spark, source, tmp_path), expected)
    assert {row["body"] for row in read_stored_rows(tmp_path, "fetch_log")} == {
        "é",
        None,
    }


def test_downloads_are_stored_byte_for_byte(spark, data_dir, tmp_path):
    download_sources(spark, data_dir, tmp_path)
    unavailable_site = LiveSite(transport=lambda url, _: (503, b""))
    outcomes = download_sources(spark, data_dir, tmp_path, site=unavailable_site)

    expected = []
    for table in ("workbooks", "seat_pages"):
        source_rows = sorted(
            tuple(row.values()) for row in read_stored_rows(data_dir, table)
        )
        latest = {(kind, url): content for _, kind, url, content in source_rows}
        downloaded = [
            tuple(row.values())[1:] for row in read_stored_rows(tmp_path, table)
        ]
        assert_same_rows(
            downloaded, [(*address, content) for address, content in latest.items()]
        )
        expected += [
            (table, *address, content is not None)
            for address, content in latest.items()
        ]
    assert_same_rows(
        outcomes.select("source_table", "kind", "url", "succeeded"), expected
    )


def test_initial_load_needs_only_urls_and_caches_responses_per_site(spark, tmp_path):
    page = seat_page(["DAPIL", "JUMLAH KURSI"], ["MA’RUF", "4"])
    responses = {
        "https://files.example/d": (
            200,
            workbook(DISTRICT_HEADER, [1, NATIONAL]),
            "utf-8",
        ),
        "https://files.example/n": (200, page.encode("cp1252"), "windows-1252"),
        "right/" + national_id(1): (200, body(payload_row(district="MA’RUF")).encode()),
    }
    (tmp_path / "addresses.csv").write_text(
        "source_table,kind,url\n"
        "workbooks,districts,https://files.example/d\n"
        "workbooks,regency,https://files.example/gone\n"
        "seat_pages,national,https://files.example/n\n"
        "seat_pages,national,https://files.example/n\n"
    )

    def refresh(base_url, responses_by_url):
        def transport(url, timeout_seconds):
            return responses_by_url.get(url, (404, b""))

        report = refresh_from_addresses(
            spark,
            tmp_path / "nothing",
            tmp_path / "output",
            addresses=str(tmp_path / "addresses.csv"),
            site=LiveSite(base_url, transport=transport),
            document_site=LiveSite(transport=transport),
            crawl_name="monday",
        )
        return report.select(
            "partai", "dapil", "jumlah_calon", "jumlah_kursi"
        ).collect()

    assert refresh("wrong/", responses) == []
    assert refresh("right/", responses) == [("A", "MA’RUF", 1, 4)]
    candidate_files = list_data_files(tmp_path / "output" / "candidates.parquet")
    assert refresh("right/", {}) == [("A", "MA’RUF", 1, 4)]
    assert (
        list_data_files(tmp_path / "output" / "candidates.parquet") == candidate_files
    )
    (quarantined,) = read_stored_rows(
        tmp_path / "output", "quarantine/regency_workbooks"
    )
    assert quarantined["url"] == "https://files.example/gone"


def test_initial_load_uses_only_latest_document_per_url(spark, sample_dir, tmp_path):
    tables = {
        "fetch_log": [
            tuple(row.values()) for row in read_stored_rows(sample_dir, "fetch_log")
        ]
    }
    for name in ("workbooks", "seat_pages"):
        downloads = sorted(
            tuple(row.values()) for row in read_stored_rows(sample_dir, name)
        )
        tables[name] = list({row[1:3]: row for row in downloads}.values())
    refresh_from_addresses(spark, sample_dir, tmp_path / "output")
    latest_dir = write_tables(tmp_path / "latest", **tables)
    assert_published(tmp_path / "output", latest_dir, tmp_path / "expected")


def test_refresh_reads_documents_from_directories(spark, tmp_path):
    files = {
        "districts/d.xlsx": workbook(DISTRICT_HEADER, [1, NATIONAL]),
        "regency/r.xlsx": workbook(["no known header"]),
        "national/n.html": seat_page(
            ["DAPIL", "JUMLAH KURSI"], ["ACEH I", "4"]
        ).encode(),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)
    append_rows(
        tmp_path,
        "fetch_log",
        [(1, national_id(1), crawl_time(), 200, body(payload_row()))],
    )
    report = full_refresh(spark, tmp_path, tmp_path / "output", from_files=True)
    assert report.select("dapil", "jumlah_calon", "jumlah_kursi").collect() == [
        ("ACEH I", 1, 4)
    ]


@pytest.mark.parametrize(
    ("last_fetch_id", "read_from"), [(4, "decoded_responses"), (1, "crawls")]
)
def test_every_request_has_an_outcome_and_bodies_are_reread_only_for_duplicate_ids(
    spark, tmp_path, published_frames, last_fetch_id, read_from
):
    sheet = workbook(DISTRICT_HEADER, *([code, NATIONAL] for code in range(1, 6)))
    valid_body = body(payload_row())
    log = [
        (1, national_id(1), crawl_time(), 200, valid_body),
        (1, national_id(1), crawl_time(), 200, valid_body),
        (2, national_id(2), crawl_time(), 503, "é"),
        (3, national_id(3), crawl_time(), None, None, "timed out"),
        (last_fetch_id, national_id(4), crawl_time(), 200, None),
    ]
    source = write_tables(
        tmp_path / "in", workbooks=[(1, "districts", "d", sheet)], fetch_log=log
    )
    candidates_from_sources(spark, source, tmp_path / "out")

    expected = [
        (national_id(1), 200, None, len(valid_body.encode()), True),
        (national_id(2), 503, None, 2, False),
        (national_id(3), None, "timed out", None, False),
        (national_id(4), 200, None, None, True),
        (national_id(5), None, "not recorded", None, False),
    ]
    assert_same_rows(
        Publisher(spark, tmp_path / "out").read("request_outcomes"), expected
    )
    (input_file,) = published_frames["request_outcomes"].inputFiles()
    assert f"/out/{read_from}" in input_file


def test_decoded_rows_are_published_before_quarantine(
    spark, small_dir, tmp_path, monkeypatch
):
    original_publish = Publisher.publish
    rows_published = []

    def spy_on_publish(publisher, name, table):
        if name in ("quarantine/seat_pages", "quarantine/regency_workbooks"):
            rows_published.append(
                bool(publisher.profile(name.replace("quarantine", "rows")))
            )
        return original_publish(publisher, name, table)

    monkeypatch.setattr(Publisher, "publish", spy_on_publish)
    seats_from_documents(spark, small_dir, tmp_path)
    assert rows_published == [True, True]


def test_urls_are_computed_once_and_documents_are_not_shuffled(
    spark, small_dir, tmp_path, published_frames
):
    download_sources(spark, small_dir, tmp_path)
    for name in ("workbooks", "seat_pages"):
        assert not any(
            small_dir in file for file in published_frames[name].inputFiles()
        )
        plan = get_executed_plan(published_frames[name])
        assert "BuildLeft" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_edge_case_urls_are_republished_only_when_url_list_changes(
    spark, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    ok_url = "https://files.example/both"
    missing_url = "https://files.example/gone"
    site = LiveSite(
        transport=lambda url, _: (200, b"x") if url == ok_url else (404, b"")
    )
    publisher = Publisher(spark, tmp_path)

    def download(rows):
        addresses = spark.createDataFrame(
            rows, "source_table string, kind string, url string"
        )
        download_documents(publisher, addresses, site, resume=True)
        (fingerprint,) = addresses.distinct().agg(F.bit_xor(F.xxhash64("*"))).first()
        assert publisher.profile("workbooks")["run_key"] == settings_key(fingerprint)
        return list_data_files(tmp_path / "workbooks.parquet")

    download([])
    assert read_stored_rows(tmp_path, "workbooks") == []

    rows = [
        ("workbooks", "districts", ok_url),
        ("workbooks", None, ok_url),
        ("workbooks", "regency", missing_url),
        ("workbooks", "regency", None),
        ("seat_pages", "national", ok_url),
    ]
    assert download(rows * 2) == download(rows)
    workbooks = [
        ("districts", ok_url, b"x"),
        (None, ok_url, b"x"),
        ("regency", missing_url, None),
    ]
    assert_same_rows(publisher.read("workbooks").drop("file_id"), workbooks)
    assert_same_rows(
        publisher.read("seat_pages").drop("page_id"), [("national", ok_url, "x")]
    )
