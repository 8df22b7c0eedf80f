import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import UTC, datetime

import pytest

from roster_analytics.llm import warc
from roster_analytics.llm.page_archive import archive_pages, parse_archived_pages
from roster_analytics.llm.warc import read_archives, write_archives
from tests.support.tables import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block, *headers):
    """Build a WARC record as a third-party tool might write it."""
    header_text = "\r\n".join(["WARC/1.0", *headers, f"content-length: {len(block)}"])
    return header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_chunks_have_running_digests_and_can_be_rearchived(spark, tmp_path):
    html = "".join(
        random.Random(0).choices(["é", "\r\n\r\n", "WARC/1.1\r\n", "x"], k=3000)
    )
    pages_df = spark.createDataFrame(
        [(1, "https://example.org/", html), (2, "b", "")], PAGES_SCHEMA
    )
    archive_pages(pages_df, str(tmp_path / "first"), chunk_bytes=700)
    chunks_df = read_archives(spark, str(tmp_path / "first"), chunk_bytes=333)
    write_archives(chunks_df.filter("is_last"), chunks_df, str(tmp_path / "with space"))

    round_trip_df = read_archives(spark, str(tmp_path / "with space"), chunk_bytes=1000)
    payload = b""
    rows = round_trip_df.filter("headers['Page-ID'] = 1").sort("chunk_number").collect()
    for chunk_number, row in enumerate(rows):
        payload += row.data
        assert len(row.data) <= 1000
        assert (row.chunk_number, row.payload_bytes) == (chunk_number, len(payload))
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()
        assert row.is_last == (payload == html.encode())
    assert payload == html.encode()
    assert_same_rows(
        parse_archived_pages(round_trip_df), parse_archived_pages(chunks_df)
    )


def test_files_follow_warc_spec_and_deduplicate_payloads(spark, tmp_path):
    rows = [
        (page_id, f"https://example.org/{page_id}", "p" * 100) for page_id in (2, 1)
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    captured_at = datetime(2025, 9, 1, tzinfo=UTC)
    manifest = archive_pages(pages_df, str(tmp_path), captured_at=captured_at).collect()
    assert [(tmp_path / row.name).stat().st_size for row in manifest] == [
        r.bytes for r in manifest
    ]
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    records = {}
    while content:
        header_bytes, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and content[length : length + 4] == b"\r\n\r\n"
        records[fields["WARC-Type"]], content = (fields, content[:length]), content[
            length + 4 :
        ]
    (response, block), (revisit, http_headers) = records["response"], records["revisit"]
    assert block == http_headers + b"p" * 100 and block.startswith(
        b"HTTP/1.1 200 OK\r\n"
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "https://example.org/1"
    assert response["WARC-Date"] == "2025-09-01T00:00:00Z"


def test_handles_edge_case_pages(spark, tmp_path):
    html = "h" * 200
    rows = [(None, "a", html), (5, "b\r\nWARC-Type: x", html), (6, None, None)] * 2
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS record_id"
    )
    archive_pages(pages_df, str(tmp_path))
    result_df = parse_archived_pages(read_archives(spark, str(tmp_path))).drop(
        "payload_digest"
    )
    expected = [
        (None, 200, "revisit", 5, "a"),
        (5, 200, "response", None, "b%0D%0AWARC-Type: x"),
        (6, 0, "response", None, "about:blank"),
    ]
    assert_same_rows(result_df, expected)
    with pytest.raises(FileExistsError):
        archive_pages(pages_df, str(tmp_path))


def test_large_partitions_roll_over_and_missing_chunks_are_detected(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", f"page {n}") for n in range(20)], PAGES_SCHEMA
    )
    archive_pages(pages_df, str(tmp_path / "first"))
    chunks_df = read_archives(spark, str(tmp_path / "first"), chunk_bytes=4)
    records_df = chunks_df.filter("is_last")
    manifest_df = write_archives(
        records_df, chunks_df, str(tmp_path / "small"), archive_bytes=1
    )
    assert [row.records for row in manifest_df.collect()] == [1] * 20
    with pytest.raises(Exception, match="not its stated payload"):
        write_archives(
            records_df, chunks_df.filter("chunk_number > 0"), str(tmp_path / "holed")
        )
    assert not list((tmp_path / "holed").glob("part-*"))


def test_reads_third_party_archives(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    content_type_header = "Content-Type: application/http; msgtype=response"
    content = make_warc_record(
        b"notes", "WARC-Record-ID: <a>", "Note: one", " two", "Note: three"
    )
    digest_header = f"WARC-Payload-Digest: sha1:{digest}"
    content += make_warc_record(
        b"HTTP/1.0 200 OK\n\nbody",
        "WARC-Record-ID: <b>",
        content_type_header,
        digest_header,
    )
    (tmp_path / "plain.warc").write_bytes(content)
    result_df = read_archives(spark, str(tmp_path)).selectExpr(
        "record_id", "headers.Note", "data"
    )
    assert_same_rows(
        result_df, [("<a>", "one two, three", b"notes"), ("<b>", None, b"body")]
    )


# These archives are corrupted on purpose.
@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (make_warc_record(b"payload")[:-6], "cut off"),
        (
            make_warc_record(b"payload", f"WARC-Payload-Digest: sha256:{'0' * 64}"),
            "match its digest",
        ),
        (b"not an archive\r\n\r\n", "malformed"),
    ],
)
def test_rejects_corrupt_archives(spark, tmp_path, content, problem):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(Exception, match=problem):
        read_archives(spark, str(tmp_path)).collect()


def test_reads_oversized_record_in_bounded_memory():
    stream = io.BufferedReader(io.BytesIO(make_warc_record(bytes(32 << 20))))
    tracemalloc.start()
    try:
        total_bytes = sum(
            len(chunk["data"])
            for chunk in warc._read_archive_chunks(stream, "test", 1 << 16)
        )
        peak_memory = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total_bytes == 32 << 20 and peak_memory < 1 << 20
