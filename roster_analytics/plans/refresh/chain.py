"""The end-to-end refresh pipeline and its seat and candidate branches.

Each stage is written as a table in the output folder. When rerun with the same inputs and settings,
a job reuses its completed stages and recomputes the rest; otherwise it overwrites them all.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import SHEET_FOOTER, WOMEN_SHARE
from roster_analytics.functions.quota import Share
from roster_analytics.operators.concurrency import run_concurrently
from roster_analytics.plans.refresh.candidates import (
    CANDIDATES,
    build_candidate_table,
    clean_candidates,
)
from roster_analytics.plans.refresh.crawling import (
    OUTCOME_COLUMNS,
    download_documents,
    read_document_urls,
    build_candidate_replay_site,
    build_document_replay_site,
    summarise_outcomes,
    with_body_bytes,
)
from roster_analytics.plans.refresh.districts import get_expected_requests
from roster_analytics.plans.refresh.documents import (
    DISTRICT_WORKBOOKS,
    REGENCY_WORKBOOKS,
    SEAT_PAGES,
    DocumentSource,
    publish_document_rows,
)
from roster_analytics.plans.refresh.monitoring import (
    COVERAGE,
    compute_coverage_metrics,
    log_coverage_warning,
)
from roster_analytics.plans.refresh.report import report_from_published
from roster_analytics.plans.refresh.responses import (
    DECODED_RESPONSES,
    RESPONSE_QUARANTINE,
    decode_responses,
    explode_records,
    filter_malformed_responses,
    read_fetch_log,
    stage_responses,
)
from roster_analytics.plans.refresh.seats import (
    district_seats,
    publish_seats,
    extract_seat_cells,
)
from roster_analytics.sources import filesystem
from roster_analytics.sources.publishing import Publisher, run_key, settings_key
from roster_analytics.sources.scratch import resolve_output_folder
from roster_analytics.sources.sites import (
    MAX_OPEN_REQUESTS,
    LiveSite,
    ReplaySite,
    Site,
    crawl,
)
from roster_analytics.sources.tables import table_path


def _build_replay_site(spark: SparkSession, data_dir: str) -> Site:
    """Build a replay site from the fetch log, with a name that changes whenever the log does."""
    fingerprint = run_key(spark, [table_path(data_dir, "fetch_log")])
    return replace(
        build_candidate_replay_site(spark, data_dir), name=f"recorded {fingerprint}"
    )


def _require_crawl_name(crawl_name: str, *sites: Site) -> None:
    if not crawl_name and not all(isinstance(site, ReplaySite) for site in sites):
        raise ValueError(
            "name the crawl, so that a restart can be told from a new visit"
        )


def _load_source_rows(
    publisher: Publisher, source: DocumentSource, data_dir: str, from_files: bool
) -> DataFrame:
    folder = source.location(data_dir, from_files) if from_files else data_dir
    documents = source.load(publisher.spark, folder, from_files)
    return publish_document_rows(publisher, source, documents)


def seats_from_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    footer: str = SHEET_FOOTER,
    from_files: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build and publish the seat table directly from downloaded seat pages and workbooks."""
    sources = SEAT_PAGES, REGENCY_WORKBOOKS
    input_paths = [source.location(data_dir, from_files) for source in sources]
    publisher = Publisher(spark, output_dir, run_key(spark, input_paths, footer))
    loaders = (
        partial(_load_source_rows, publisher, source, data_dir, from_files)
        for source in sources
    )
    pages, regency = run_concurrently(spark, *loaders)
    national = pages.filter(F.col("kind") == "national")
    provincial = pages.filter(F.col("kind") == "provincial")
    cells = extract_seat_cells(national, provincial, regency, footer, carry=["doc_id"])
    return publish_seats(publisher, cells, strict)


def candidates_from_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: Site | None = None,
    crawl_name: str = "",
    max_open_requests: int = MAX_OPEN_REQUESTS,
    from_files: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build and publish the candidate table: derive request ids, fetch each once, extract, clean.

    If `site` is omitted, responses are replayed from the stored fetch log. Changes to a live site
    can't be detected from the data folder, so each new live crawl needs a new `crawl_name`, such as
    the date. Rerunning with the same name and site fetches only requests with no saved outcome.
    """
    site = site or _build_replay_site(spark, data_dir)
    _require_crawl_name(crawl_name, site)
    key = run_key(
        spark,
        [DISTRICT_WORKBOOKS.location(data_dir, from_files)],
        site.name,
        crawl_name,
    )
    publisher = Publisher(spark, output_dir, key)

    district_codes = _load_source_rows(
        publisher, DISTRICT_WORKBOOKS, data_dir, from_files
    )
    requests = publisher.publish("request_ids", get_expected_requests(district_codes))

    crawl_dir = filesystem.join(publisher.folder, "crawls", key)
    fetches = crawl(
        requests, site, table_path(crawl_dir, "fetch_log"), max_open_requests
    )

    log = with_body_bytes(read_fetch_log(spark, crawl_dir))
    decoded = stage_responses(
        publisher, decode_responses(log, carry=OUTCOME_COLUMNS), strict
    )
    records = explode_records(decoded)
    # Decoding can skip duplicate fetch ids. The saved bodies are re-read only in that case.
    all_decoded = publisher.row_count(DECODED_RESPONSES) == publisher.row_count(
        "request_ids"
    )
    candidates, coverage, *_ = publisher.publish_all(
        {
            CANDIDATES: build_candidate_table(records),
            COVERAGE: compute_coverage_metrics(records, requests),
            RESPONSE_QUARANTINE: filter_malformed_responses(decoded),
            "request_outcomes": summarise_outcomes(decoded if all_decoded else fetches),
        }
    )
    log_coverage_warning(coverage)
    return candidates


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: Site | None = None,
    crawl_name: str = "",
    max_open_requests: int = MAX_OPEN_REQUESTS,
    share: Share = WOMEN_SHARE,
    footer: str = SHEET_FOOTER,
    from_files: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build the seat table, candidate table and report from downloaded documents and responses.

    Failed requests are skipped, and unreadable documents and invalid cells are quarantined.
    With `strict`, an invalid seat cell or a malformed response fails the run. With `from_files`,
    documents are read from the folders `districts`, `regency`, `national` and `provincial`.
    """
    folder = resolve_output_folder(spark, output_dir)
    common_kwargs = {"from_files": from_files, "strict": strict}
    seats_job = partial(
        seats_from_documents, spark, data_dir, folder, footer=footer, **common_kwargs
    )
    candidates_job = partial(
        candidates_from_sources,
        spark,
        data_dir,
        folder,
        site=site,
        crawl_name=crawl_name,
        max_open_requests=max_open_requests,
        **common_kwargs,
    )
    run_concurrently(spark, seats_job, candidates_job)
    return report_from_published(spark, folder, folder, share=share)


def refresh_from_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    addresses: str | None = None,
    site: Site | None = None,
    document_site: Site | None = None,
    crawl_name: str = "",
    max_open_requests: int = MAX_OPEN_REQUESTS,
    share: Share = WOMEN_SHARE,
    footer: str = SHEET_FOOTER,
    strict: bool = False,
) -> DataFrame:
    """Run an initial load: download the source documents, then run `full_refresh` on them.

    `addresses` is a CSV file of `source_table`, `kind` and `url`, and `site` serves the candidate
    lists. If both are given, nothing is read from `data_dir`; otherwise they fall back to its
    stored documents and fetch log respectively. Each URL is downloaded once, into `sources/` under
    the output folder, and failed downloads are quarantined.
    """
    if document_site is None:
        document_site = (
            LiveSite() if addresses else build_document_replay_site(spark, data_dir)
        )
    site = site or _build_replay_site(spark, data_dir)
    _require_crawl_name(crawl_name, site, document_site)

    folder = resolve_output_folder(spark, output_dir)
    urls = read_document_urls(spark, data_dir, addresses)
    sources_dir = filesystem.join(
        folder, "sources", settings_key(document_site.name, crawl_name)
    )
    publisher = Publisher(spark, sources_dir)
    download_documents(publisher, urls, document_site, max_open_requests, resume=True)
    return full_refresh(
        spark,
        sources_dir,
        folder,
        site=site,
        crawl_name=crawl_name,
        max_open_requests=max_open_requests,
        share=share,
        footer=footer,
        strict=strict,
    )


def refresh_from_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: Share = WOMEN_SHARE,
    footer: str = SHEET_FOOTER,
) -> DataFrame:
    """Publish the seat table, candidate table and report from previously decoded rows."""
    folder = resolve_output_folder(spark, output_dir)
    seats_job = partial(district_seats, spark, data_dir, folder, footer=footer)
    run_concurrently(
        spark, seats_job, partial(clean_candidates, spark, data_dir, folder)
    )
    return report_from_published(spark, folder, folder, share=share)
