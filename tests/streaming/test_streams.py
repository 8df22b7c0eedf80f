"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random
import threading
import time

import pytest

from roster_analytics.catalog import JOBS_BY_AREA
from roster_analytics.election import NATIONAL
from roster_analytics.sources.keyed_table import KeyedTable
from roster_analytics.streaming.candidates import (
    stream_candidate_ingest,
    stream_quota_monitor,
)
from roster_analytics.streaming.crawl_health import (
    stream_coverage_progress,
    stream_failure_bursts,
    stream_fetch_health,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.documents import body, national_id, payload_row
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    crawl_time,
    run_reference_sql,
    write_tables,
)


@pytest.mark.parametrize("job", JOBS_BY_AREA["streaming"])
def test_handles_late_rows_duplicates_and_batch_replay(spark, tmp_path, job):
    tables = generate_edge_case_tables()
    fetch_log = random.Random(1).sample(tables["fetch_log"], len(tables["fetch_log"]))
    source_dir = write_tables(
        tmp_path / "source", **{**tables, "fetch_log": fetch_log[:150]}
    )
    job(spark, source_dir, tmp_path)

    # Delete the checkpoint commit file to simulate a crash right after the batch was written.
    (commit_file,) = tmp_path.glob("*/checkpoint/commits/0")
    commit_file.unlink()
    commit_file.with_name(".0.crc").unlink()

    append_rows(source_dir, "fetch_log", fetch_log[100:])
    assert_same_rows(
        job(spark, source_dir, tmp_path), run_reference_sql(job.__name__, source_dir)
    )


def test_late_failure_merges_two_bursts(spark, tmp_path):
    def make_failures(*minutes):
        return [(minute, "a", crawl_time(minutes=minute), 503) for minute in minutes]

    failure_past_gap = (99, "a", crawl_time(minutes=35, microseconds=1), None)
    source_dir = write_tables(
        tmp_path / "source", fetch_log=[*make_failures(0, 1, 21, 25), failure_past_gap]
    )
    assert stream_failure_bursts(spark, source_dir, tmp_path).count() == 2
    append_rows(source_dir, "fetch_log", make_failures(11))
    bursts_df = stream_failure_bursts(spark, source_dir, tmp_path)
    assert_same_rows(bursts_df, [("a", crawl_time(), crawl_time(minutes=25), 5, 0)])


def test_withdrawn_list_is_deleted_and_not_restored_by_stale_fetch(spark, tmp_path):
    two_party_body = body(payload_row("A"), payload_row("B"))
    source_dir = write_tables(tmp_path / "source")
    for fetch_id, day, content, expected_parties in [
        (1, 1, two_party_body, "AB"),
        (2, 3, body(payload_row("a")), "A"),
        (3, 2, two_party_body, "A"),
    ]:
        append_rows(
            source_dir, "fetch_log", [(fetch_id, "a", crawl_time(day), 200, content)]
        )
        assert_same_rows(
            stream_quota_monitor(spark, source_dir, tmp_path).select("partai"),
            expected_parties,
        )


def test_malformed_response_is_quarantined_once(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source")
    for _ in range(2):
        append_rows(
            source_dir,
            "fetch_log",
            [(1, "a", crawl_time(), 200, body(payload_row(number="x")))],
        )
        assert stream_candidate_ingest(spark, source_dir, tmp_path).isEmpty()
    output_df = spark.read.parquet(f"{tmp_path}/candidate_ingest/rows")
    quarantine_df = output_df.filter("part = 'quarantine'")
    assert_same_rows(
        quarantine_df.select("data_id", "reason"),
        [("a", "no_urut: not a whole number")],
    )


def test_missing_log_raises_but_empty_log_directory_is_allowed(spark, tmp_path):
    append_rows(tmp_path, "district_codes", [("1", NATIONAL)])
    with pytest.raises(FileNotFoundError):
        stream_coverage_progress(spark, tmp_path)
    (tmp_path / "fetch_log.parquet").mkdir()
    assert_same_rows(
        stream_coverage_progress(spark, tmp_path), [(NATIONAL, 1, 0, 0, None)]
    )


def test_polling_stream_processes_new_files_and_preserves_session_config(
    spark, tmp_path
):
    source_dir = write_tables(
        tmp_path / "source", fetch_log=[(1, "a", crawl_time(), 200)]
    )
    original_conf, results = spark.conf.getAll, []
    stream_thread = threading.Thread(
        target=lambda: results.append(
            stream_fetch_health(spark, source_dir, tmp_path, poll_seconds=1)
        )
    )
    stream_thread.start()
    while stream_thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        append_rows(source_dir, "fetch_log", [(2, "a", crawl_time(), 503)])
        query.processAllAvailable()
    finally:
        query.stop()
        stream_thread.join()
    assert_same_rows(results[0].select("fetches", "answered"), [(2, 1)])
    assert spark.conf.getAll == original_conf


def test_progress_recomputes_only_affected_buckets_without_scanning_districts(
    spark, tmp_path, monkeypatch
):
    def spy_replace(table, df, original=KeyedTable.replace):
        scanned_files.extend(df.inputFiles())
        written_counts[table.keys[-1]] = df.count()
        original(table, df)

    codes = [(str(code), NATIONAL) for code in range(300)]
    source_dir = write_tables(tmp_path / "source", district_codes=codes)
    stream_coverage_progress(spark, source_dir, tmp_path)
    append_rows(source_dir, "fetch_log", [(1, national_id(7), crawl_time(), 200)])
    scanned_files, written_counts = [], {}
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "replace", spy_replace)
        progress_df = stream_coverage_progress(spark, source_dir, tmp_path)
    assert_same_rows(progress_df, [(NATIONAL, 300, 1, 1, crawl_time())])
    assert written_counts == {"data_id": 1, "bucket": 1, "jenis_dapil": 1}
    assert scanned_files and not any("district_codes" in file for file in scanned_files)

    append_rows(source_dir, "district_codes", [("300", NATIONAL)])
    progress_df = stream_coverage_progress(spark, source_dir, tmp_path)
    assert_same_rows(progress_df, [(NATIONAL, 301, 1, 1, crawl_time())])
