import io
import time
from email import message_from_string
from pathlib import Path
from urllib.error import HTTPError

import pytest

from roster_analytics.sources import sites
from roster_analytics.sources.sites import LiveSite, crawl
from tests.support.tables import assert_same_rows


def make_requests_df(spark, ids):
    return spark.createDataFrame([(str(data_id),) for data_id in ids], "data_id string")


def test_fetches_complete_files_and_records_missing_file_error(spark, tmp_path):
    content = bytes(range(256)) * 4000
    (tmp_path / "a b").write_bytes(content)
    site = LiveSite(tmp_path.as_uri() + "/")
    responses_df = crawl(
        make_requests_df(spark, ["a b", "a b", "gone"]),
        site,
        f"{tmp_path}/saved",
        as_text=False,
    )
    found, missing = responses_df.orderBy("data_id").collect()
    assert (found.http_status, found.body, found.error_text) == (200, content, None)
    assert (missing.http_status, missing.body) == (None, None)
    assert "No such file" in missing.error_text


def test_rejects_stored_url_pointing_to_local_file(spark, tmp_path):
    (tmp_path / "local").write_text("not for download")
    requests_df = make_requests_df(spark, [(tmp_path / "local").as_uri()])
    responses_df = crawl(requests_df, LiveSite(), f"{tmp_path}/saved")
    assert_same_rows(
        responses_df.select("body", "error_text"), [(None, "not a web address")]
    )


def test_crawl_continues_after_failures_and_timeouts(spark, tmp_path):
    def transport(url, timeout_seconds):
        if url.endswith("slow"):
            raise TimeoutError(f"timed out after {timeout_seconds}")
        return (
            (503, "occupé".encode("latin-1"))
            if url.endswith("busy")
            else (200, "é".encode())
        )

    site = LiveSite("https://site.example/", timeout_seconds=2, transport=transport)
    responses_df = crawl(
        make_requests_df(spark, ["ok", "slow", "busy"]), site, f"{tmp_path}/saved"
    )
    expected = [
        ("ok", 200, "é", None),
        ("slow", None, None, "timed out after 2"),
        ("busy", 503, "occupé", None),
    ]
    assert_same_rows(
        responses_df.select("data_id", "http_status", "body", "error_text"), expected
    )
    timed_df = responses_df.dropna(subset=["fetched_at", "elapsed_ms"])
    assert timed_df.select("fetch_id").distinct().count() == 3


def test_http_error_is_returned_as_response(monkeypatch):
    def raise_http_error(url, timeout):
        headers = message_from_string("Content-Type: text/plain; charset=KOI8-R")
        raise HTTPError(url, 429, "Too Many Requests", headers, io.BytesIO(b"later"))

    monkeypatch.setattr(sites, "urlopen", raise_http_error)
    status, chunks, charset = sites.http_get("https://site.example/", 1)
    assert (status, b"".join(chunks), charset) == (429, b"later", "koi8-r")


@pytest.mark.parametrize("limit", [3, 10])
def test_concurrency_limit_applies_across_all_tasks(spark, tmp_path, limit):
    def transport(url, timeout_seconds):
        started_at = time.time()
        time.sleep(0.1)
        return 200, f"{started_at} {time.time()}".encode()

    site = LiveSite("https://site.example/", transport=transport)
    responses_df = crawl(
        make_requests_df(spark, range(50)), site, f"{tmp_path}/saved", limit
    )
    intervals = [tuple(map(float, row.body.split())) for row in responses_df.collect()]
    peak_concurrency = max(
        sum(start <= now < end for start, end in intervals) for now, _ in intervals
    )
    assert len(intervals) == 50
    assert 1 < peak_concurrency <= limit


def test_restart_skips_requests_with_saved_responses(spark, tmp_path):
    request_log_path = str(tmp_path / "diary")
    output_dir = f"{tmp_path}/saved"

    def transport(url, timeout_seconds):
        data_id = url.rpartition("/")[2]
        with open(request_log_path, "a") as log_file:
            log_file.write(data_id + "\n")
        return 200, data_id.encode()

    site = LiveSite("https://site.example/", requests_per_save=10, transport=transport)

    class InterruptingSite:
        requests_per_save = site.requests_per_save

        def answer(self, *args):
            if Path(request_log_path).exists():
                raise InterruptedError
            return site.answer(*args)

    with pytest.raises(InterruptedError):
        crawl(make_requests_df(spark, range(30)), InterruptingSite(), output_dir)
    assert 0 < len(Path(request_log_path).read_text().split()) < 30

    responses_df = crawl(make_requests_df(spark, range(30)), site, output_dir)
    assert_same_rows(responses_df.select("body"), make_requests_df(spark, range(30)))
    assert sorted(map(int, Path(request_log_path).read_text().split())) == list(
        range(30)
    )


def test_slow_or_stalled_response_times_out(spark, tmp_path):
    def iter_slow_chunks():
        while True:
            time.sleep(0.02)
            yield b"x"

    def transport(url, timeout_seconds):
        time.sleep(600 if url.endswith("stuck") else 0)
        return 200, (
            iter_slow_chunks() if url.endswith("drip") else iter([b"wh", b"ole"])
        )

    site = LiveSite("https://site.example/", deadline_seconds=1, transport=transport)
    responses_df = crawl(
        make_requests_df(spark, ["drip", "stuck", "ok"]), site, f"{tmp_path}/saved"
    )
    timeout_result = (None, None, "timed out: no whole reply within 1 s")
    expected = [
        ("drip", *timeout_result),
        ("stuck", *timeout_result),
        ("ok", 200, "whole", None),
    ]
    assert_same_rows(
        responses_df.select("data_id", "http_status", "body", "error_text"), expected
    )


def test_decodes_body_with_declared_charset(spark, tmp_path):
    page = "<html><META charset='windows-1252'>Ma’ruf"
    stub_responses = {
        "header": (200, "Ma’ruf".encode("cp1252"), "windows-1252"),
        "meta": (200, page.encode("cp1252")),
        "header wins": (200, page.encode(), "utf-8"),
        "unknown": (200, "Ma’ruf".encode(), "no-such-charset"),
    }
    site = LiveSite(
        "site/", transport=lambda url, _: stub_responses[url.removeprefix("site/")]
    )
    responses_df = crawl(
        make_requests_df(spark, stub_responses), site, f"{tmp_path}/saved"
    )
    expected = zip(stub_responses, ["Ma’ruf", page, page, "Ma’ruf"])
    assert_same_rows(responses_df.select("data_id", "body"), expected)
