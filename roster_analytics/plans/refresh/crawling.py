"""Fetch candidate lists and source documents, and build the retry queue.

These jobs replay stored responses unless they are given a live site.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roster_analytics.plans.refresh.districts import get_expected_requests
from roster_analytics.plans.refresh.responses import (
    decode_responses,
    latest_fetch_value,
    read_fetch_log,
)
from roster_analytics.sources import filesystem
from roster_analytics.sources.charsets import decode_text
from roster_analytics.sources.publishing import (
    Publisher,
    pin_settings,
    raise_on_rejects,
    run_key,
    settings_key,
)
from roster_analytics.sources.scratch import materialize, resolve_output_folder
from roster_analytics.sources.sites import (
    HTTP_OK,
    MAX_OPEN_REQUESTS,
    LiveSite,
    ReplaySite,
    Site,
    crawl,
)
from roster_analytics.sources.tables import read_table, table_path

URL_COLUMNS = ["source_table", "kind", "url"]
OUTCOME_COLUMNS = ["http_status", "error_text", "body_bytes"]


def build_candidate_replay_site(spark: SparkSession, data_dir: str) -> Site:
    """Build a site that replays candidate responses from the stored fetch log."""
    return ReplaySite(read_table(spark, data_dir, "fetch_log"))


def with_body_bytes(fetches: DataFrame) -> DataFrame:
    """Add `body_bytes`, the size of the response body, unless the column already exists."""
    if "body_bytes" in fetches.columns:
        return fetches
    return fetches.withColumn("body_bytes", F.octet_length("body").cast("long"))


def summarise_outcomes(fetches: DataFrame) -> DataFrame:
    """Return the outcome of each fetch, without the response body."""
    succeeded = F.col("http_status").eqNullSafe(HTTP_OK).alias("succeeded")
    return with_body_bytes(fetches).select("data_id", *OUTCOME_COLUMNS, succeeded)


def fetch_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: Site | None = None,
    max_open_requests: int = MAX_OPEN_REQUESTS,
) -> DataFrame:
    """Request every district's candidate list once and save each outcome with its body.

    Outcomes are written to the `fetch_log` table in `output_dir`. A rerun with the same folder
    requests only the ids with no saved outcome; a different site requires a different folder.
    """
    requests = get_expected_requests(read_table(spark, data_dir, "district_codes"))
    folder = resolve_output_folder(spark, output_dir)
    site = site or build_candidate_replay_site(spark, data_dir)
    pin_settings(spark, filesystem.join(folder, "crawls", "fetch_log"), site=site.name)
    fetches = crawl(requests, site, table_path(folder, "fetch_log"), max_open_requests)
    return summarise_outcomes(fetches).join(requests, "data_id", "left_semi")


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both document tables as `source_table`, `doc_id`, `kind`, `url` and `content`."""
    workbooks = read_table(spark, data_dir, "workbooks").select(
        F.lit("workbooks"), "file_id", "kind", "url", "file_bytes"
    )
    pages = read_table(spark, data_dir, "seat_pages").select(
        F.lit("seat_pages"), "page_id", "kind", "url", F.col("html").cast("binary")
    )
    return workbooks.union(pages).toDF(
        "source_table", "doc_id", "kind", "url", "content"
    )


def build_document_replay_site(spark: SparkSession, data_dir: str) -> Site:
    """Build a site that replays the stored download with the highest id for each URL."""
    has_content = F.col("content").isNotNull()
    log = read_downloads(spark, data_dir).select(
        F.col("doc_id").alias("fetch_id"),
        F.col("url").alias("data_id"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.when(has_content, HTTP_OK).alias("http_status"),
        F.col("content").alias("body"),
        F.lit("utf-8").alias("charset"),
        F.when(~has_content, "no content was recorded").alias("error_text"),
        F.lit(None).cast("int").alias("elapsed_ms"),
    )
    input_paths = [table_path(data_dir, name) for name in ("workbooks", "seat_pages")]
    return ReplaySite(log, name=f"recorded {run_key(spark, input_paths)}")


def read_document_urls(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame:
    """Read distinct `URL_COLUMNS` from a CSV file with that header, or from stored documents."""
    if csv_path is None:
        return read_downloads(spark, data_dir).select(*URL_COLUMNS).distinct()
    urls = spark.read.csv(csv_path, header=True).select(*URL_COLUMNS)
    is_known_table = F.col("source_table").isin("workbooks", "seat_pages")
    is_valid = is_known_table & F.col("kind").isNotNull() & F.col("url").isNotNull()
    raise_on_rejects(urls.filter(~is_valid.eqNullSafe(True)), "unusable address")
    return urls.distinct()


def download_documents(
    publisher: Publisher,
    addresses: DataFrame,
    site: Site,
    max_open_requests: int = MAX_OPEN_REQUESTS,
    *,
    resume: bool = False,
) -> DataFrame:
    """Download each `url` once, publish `workbooks` and `seat_pages`, and return the outcomes.

    `addresses` has `source_table` ('workbooks' or 'seat_pages'), `kind` and `url`. A failed
    download keeps its row with null content, so downstream jobs quarantine it. With `resume`,
    tables already completed for the same `addresses` are reused.
    """
    addresses = addresses.select(
        "source_table", "kind", F.col("url").alias("data_id")
    ).distinct()
    checksum = F.bit_xor(F.xxhash64(*addresses.columns)).alias("stamp")
    addresses = materialize(
        addresses.observe(observation := Observation(), checksum), "addresses"
    )
    if resume:
        publisher = Publisher(
            publisher.spark, publisher.folder, settings_key(observation.get["stamp"])
        )
    downloads_path = table_path(publisher.folder, "downloads")
    fetches = crawl(addresses, site, downloads_path, max_open_requests, as_text=False)

    # Spark knows the materialized URL list's size. If it can broadcast it, no document is shuffled.
    documents = addresses.join(fetches, "data_id")
    content = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    doc_id = F.xxhash64("kind", "data_id")
    url = F.col("data_id").alias("url")
    html = decode_text(content, "charset").alias("html")
    columns_by_table = {
        "workbooks": [
            doc_id.alias("file_id"),
            "kind",
            url,
            content.alias("file_bytes"),
        ],
        "seat_pages": [doc_id.alias("page_id"), "kind", url, html],
    }
    for name, columns in columns_by_table.items():
        publisher.publish(
            name, documents.filter(F.col("source_table") == name).select(*columns)
        )
    return addresses.join(summarise_outcomes(fetches), "data_id").withColumnRenamed(
        "data_id", "url"
    )


def download_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    addresses: str | None = None,
    site: Site | None = None,
    max_open_requests: int = MAX_OPEN_REQUESTS,
) -> DataFrame:
    """Download the workbooks and seat pages and store their raw content.

    `addresses` is a CSV file of `source_table`, `kind` and `url`; if omitted, the URLs of the
    stored documents are used. `output_dir` can then be used as the data folder of a refresh. A
    rerun downloads only the remaining URLs.
    """
    urls = read_document_urls(spark, data_dir, addresses)
    site = site or (
        LiveSite() if addresses else build_document_replay_site(spark, data_dir)
    )
    return download_documents(
        Publisher(spark, output_dir), urls, site, max_open_requests
    )


def classify_fetches(log: DataFrame) -> DataFrame:
    """Return each distinct fetch with its `outcome` and `payload_rows`."""
    return decode_responses(log, keep=()).drop("reason").distinct()


def find_unanswered_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return the requests that never got a well-formed response, with their latest outcome."""
    history = (
        classify_fetches(log)
        .groupBy("data_id")
        .agg(
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            latest_fetch_value("outcome").alias("last_outcome"),
            F.bool_or(F.col("outcome").isin("ok", "empty")).alias("settled"),
        )
    )
    return (
        requests.join(history, "data_id", "left")
        .fillna({"attempts": 0, "settled": False})
        .filter(~F.col("settled"))
        .drop("settled")
    )


def retry_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the request ids that still have no well-formed response after a crawl."""
    requests = get_expected_requests(read_table(spark, data_dir, "district_codes"))
    queue = find_unanswered_requests(requests, read_fetch_log(spark, data_dir))
    return Publisher(spark, output_dir).publish("retry_queue", queue)
