"""Archive web pages as WARC records with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_analytics.llm.warc import CHUNK_BYTES, split_payloads, write_archives
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.sources.scratch import materialize

_PAGE_ID = "Page-ID"
# Values defined by the WARC 1.1 and HTTP specifications.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK_TYPE = "application/http;msgtype=response"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the file manifest.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among identical payloads of
    at least `min_revisit_bytes`, the page with the smallest id (nulls last) becomes a response
    record and the others become revisit records. A null url is written as `about:blank`, and
    duplicate rows are written once. Records are dated `captured_at`, which defaults to now.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    payloads = payloads.withColumns(
        {"record_id": _record_id(), "size": F.octet_length("payload")}
    )

    # Identify revisits from metadata alone, so payloads are shuffled only by the writer.
    metadata = materialize(payloads.drop("payload"), "pages")
    first_page = F.min(
        F.struct(F.isnull("page_id"), "page_id", "record_id", "url")
    ).alias("first")
    originals = (
        metadata.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page)
    )
    is_revisit = F.col("first.record_id") != F.col("record_id")
    date = F.lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("first.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit(_BLOCK_TYPE),
        _PAGE_ID: F.col("page_id").cast("string"),
    }
    records = null_safe_join(metadata, originals, ["digest"], "left").select(
        "record_id",
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.format_string(_HTTP_HEAD, "size").cast("binary").alias("http_head"),
        F.when(is_revisit, 0)
        .otherwise(F.col("size"))
        .cast("long")
        .alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
    )
    return write_archives(records, split_payloads(payloads, chunk_bytes), output_dir)


def parse_archived_pages(chunks: DataFrame) -> DataFrame:
    """Parse archive chunks into one row per page record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (a page
    id) and `url`. A revisit record takes the length and digest of the response it refers to, or
    nulls if that response is missing from `chunks`.
    """
    headers = F.col("headers")
    records = chunks.filter("is_last").select(
        headers[_PAGE_ID].try_cast("long").alias("page_id"),
        headers["WARC-Type"].alias("record_type"),
        headers["WARC-Target-URI"].alias("url"),
        F.coalesce(headers["WARC-Refers-To"], "record_id").alias("holder"),
        "payload_bytes",
        "payload_digest",
    )
    record_type = F.col("record_type")
    payload_columns = ["payload_bytes", "payload_digest"]
    records = materialize(
        records.filter(record_type.isin("response", "revisit")), "records"
    )
    responses = records.filter(record_type == "response").select(
        "holder", *payload_columns, F.col("page_id").alias("original")
    )
    refers_to = F.when(record_type == "revisit", F.col("original")).alias("refers_to")
    return null_safe_join(
        records.drop(*payload_columns), responses, ["holder"], "left"
    ).select("page_id", *payload_columns, "record_type", refers_to, "url")


def _record_id() -> Column:
    """Return a name-based UUID for the page that is stable across retries and duplicate rows."""
    name_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
