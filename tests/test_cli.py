import pytest

from roster_analytics.catalog import JOBS
from roster_analytics.cli import build_parser, run_job
from roster_analytics.sources.sites import LiveSite
from tests.support.tables import read_stored_rows


def parse_args(*argv):
    return build_parser().parse_args(list(map(str, argv)))


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    args = parse_args(
        "full_refresh", "in", "--site", "https://example/", "--max-open-requests", 3
    )
    assert args.site == LiveSite("https://example/")
    assert args.max_open_requests == 3
    assert parse_args("full_refresh", "in").site is None
    assert (
        parse_args("stream_fetch_health", "in", "--poll-seconds", 5).poll_seconds == 5
    )
    assert parse_args("read_seat_pages", "in", "--from-files").from_files is True


def test_rejects_option_from_another_job():
    with pytest.raises(SystemExit):
        parse_args("request_ids", "in", "--share", "0.4")


def test_query_job_result_is_published_under_job_name(spark, small_dir, tmp_path):
    args = parse_args(
        "worst_lists_per_party", small_dir, "--output", tmp_path, "--per-party", 2
    )
    run_job(spark, args)
    assert {
        row["list_rank"] for row in read_stored_rows(tmp_path, "worst_lists_per_party")
    } == {1, 2}


def test_writer_job_receives_output_directory(spark, small_dir, tmp_path):
    args = parse_args(
        "representation_report", small_dir, "--output", tmp_path, "--share", "0.5"
    )
    run_job(spark, args)
    rows = read_stored_rows(tmp_path, "report")
    assert rows and all(
        row["keterwakilan_perempuan"] == row["jumlah_calon"] / 2 for row in rows
    )
