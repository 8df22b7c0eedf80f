"""Fetch a DataFrame of requests from a live or replayed site and persist every result."""

import math
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException, IncompleteRead
from itertools import batched, takewhile
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roster_analytics.sources import filesystem, scratch
from roster_analytics.sources.charsets import decode_text
from roster_analytics.sources.tables import SCHEMAS

HTTP_OK = 200
MAX_OPEN_REQUESTS = 10
NOT_RECORDED = "not recorded"

# A callable that takes a URL and a timeout and returns the fields of a `Reply`.
Transport = Callable[[str, float], tuple]

_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_HASH_BUCKETS = 1 << 40
_REPLIES_PER_BATCH = 100
_READ_BYTES = 1 << 16
_DOWNLOAD_SCHEMA = SCHEMAS["fetch_log"].replace(
    "body string", "body binary, charset string"
)
_REPLY_SCHEMA = pa.schema(
    {
        "data_id": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.binary(),
        "charset": pa.string(),
        "error_text": pa.string(),
        "elapsed_ms": pa.int32(),
    }
)


class Reply(NamedTuple):
    """An HTTP response. The body may be a stream of chunks."""

    status: int
    body: bytes | Iterable[bytes]
    charset: str | None = None


class Site(Protocol):
    """Interface for a source of HTTP responses."""

    # Unique identifier, so that responses saved for another site are never reused for this one.
    name: str
    # Approximate number of requests per write; None to write once at the end.
    requests_per_save: int | None

    def answer(self, requests_df: DataFrame, max_open_requests: int) -> DataFrame:
        """Return one fetch log row per `data_id`, including failed requests.

        `body` is either text, or bytes with the declared encoding in a `charset` column.
        """


def http_get(url: str, timeout_seconds: float) -> Reply:
    """Send a GET request. TLS certificates are verified; a `file:` URL returns status 200."""
    try:
        response = urlopen(
            quote(url, safe=_URL_SAFE_CHARACTERS), timeout=timeout_seconds
        )
    except HTTPError as http_error:
        response = http_error

    def iter_chunks() -> Iterator[bytes]:
        with response:
            while chunk := response.read1(_READ_BYTES):
                yield chunk
            if missing_bytes := getattr(response, "length", None):
                raise IncompleteRead(b"", missing_bytes)

    charset = response.headers.get_content_charset() if response.headers else None
    return Reply(response.status or HTTP_OK, iter_chunks(), charset)


@dataclass(frozen=True)
class LiveSite:
    """A live website. Executors request `base_url` plus each id, without retries.

    A request times out after `timeout_seconds` of inactivity, or after `deadline_seconds` in
    total, even if data is still being received.
    """

    base_url: str = ""
    timeout_seconds: float = 60
    deadline_seconds: float = 300
    requests_per_save: int | None = 5_000
    transport: Transport = http_get

    @property
    def name(self) -> str:
        """See `Site`."""
        return f"live {self.base_url}"

    def answer(self, requests_df: DataFrame, max_open_requests: int) -> DataFrame:
        """Fetch the requests, splitting the concurrency limit across per-task thread pools."""
        spark = requests_df.sparkSession
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise RuntimeError(
                "spark.speculation would repeat requests beyond the limit"
            )
        num_tasks = min(max_open_requests, spark.sparkContext.defaultParallelism)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            num_threads = len(
                range(
                    TaskContext.get().partitionId() % num_tasks,
                    max_open_requests,
                    num_tasks,
                )
            )
            ids = (
                data_id for batch in batches for data_id in batch["data_id"].to_pylist()
            )
            with ThreadPoolExecutor(num_threads) as pool:
                for id_batch in batched(ids, _REPLIES_PER_BATCH):
                    responses = list(pool.map(self._request, id_batch))
                    yield pa.RecordBatch.from_pylist(responses, _REPLY_SCHEMA)

        return (
            requests_df.select("data_id")
            .repartition(num_tasks, "data_id")
            .mapInArrow(fetch_partition, from_arrow_schema(_REPLY_SCHEMA))
            .withColumn("fetch_id", F.xxhash64("data_id", "fetched_at"))
        )

    def _request(self, data_id: str) -> dict:
        record = {"data_id": data_id, "fetched_at": datetime.now(UTC)}
        start_time = time.monotonic()
        try:
            # A URL taken entirely from input data must not access the executor's local files.
            if not self.base_url and urlsplit(data_id).scheme not in ("http", "https"):
                raise ValueError("not a web address")
            status, body, charset = self._whole_reply(self.base_url + data_id)
            record.update(http_status=status, body=body, charset=charset)
        except (OSError, HTTPException, ValueError) as error:
            record["error_text"] = str(error) or type(error).__name__
        return {**record, "elapsed_ms": round((time.monotonic() - start_time) * 1000)}

    def _whole_reply(self, url: str) -> Reply:
        """Read the full response in a thread to enforce the deadline if the transport blocks."""
        future, cancelled = Future(), threading.Event()
        read_timeout = min(self.timeout_seconds, self.deadline_seconds)

        def read_response() -> None:
            try:
                response = Reply(*self.transport(url, read_timeout))
                chunks = (
                    [response.body]
                    if isinstance(response.body, bytes)
                    else response.body
                )
                body = b"".join(takewhile(lambda _: not cancelled.is_set(), chunks))
                future.set_result(response._replace(body=body))
            except Exception as error:
                future.set_exception(error)

        reader_thread = threading.Thread(target=read_response, daemon=True)
        reader_thread.start()
        reader_thread.join(self.deadline_seconds)
        if reader_thread.is_alive():
            cancelled.set()
            # The request stays in flight until the thread sees the cancellation on its next chunk.
            reader_thread.join(read_timeout)
            raise TimeoutError(
                f"timed out: no whole reply within {self.deadline_seconds} s"
            )
        return future.result()


@dataclass(frozen=True)
class ReplaySite:
    """A site that replays a fetch log, returning the latest response per id, even a failed one."""

    log: DataFrame
    name: str = "recorded"
    requests_per_save: int | None = None

    def answer(self, requests_df: DataFrame, max_open_requests: int) -> DataFrame:
        """Join the requests to the log. No connections are opened, so the limit is always met."""
        response = F.struct(*self.log.drop("data_id").columns)
        latest_df = self.log.groupBy("data_id").agg(
            F.max_by(response, F.struct("fetched_at", "fetch_id")).alias("reply")
        )
        responses_df = requests_df.select("data_id").join(
            latest_df.hint("merge"), "data_id", "left"
        )
        is_unmatched = F.col("fetch_id").isNull()
        return responses_df.select("data_id", "reply.*").withColumns(
            {
                "fetch_id": F.coalesce("fetch_id", F.xxhash64("data_id")),
                "fetched_at": F.coalesce("fetched_at", F.current_timestamp()),
                "error_text": F.when(is_unmatched, NOT_RECORDED).otherwise(
                    F.col("error_text")
                ),
            }
        )


def crawl(
    requests_df: DataFrame,
    site: Site,
    output_dir: str,
    max_open_requests: int = MAX_OPEN_REQUESTS,
    as_text: bool = True,
) -> DataFrame:
    """Fetch each distinct `data_id` not yet saved in `output_dir` and append the results.

    Returns all saved rows, with the fetch log columns. Results are persisted before parsing, so
    later actions and executor failures never repeat a saved request, and a restart fetches only
    the remaining ids. Bodies are decoded using their declared charset; if `as_text` is false they
    remain bytes, with an additional `charset` column.
    """
    if max_open_requests < 1:
        raise ValueError("at least one request must be allowed to be open")
    spark = requests_df.sparkSession
    reader = spark.read.schema(SCHEMAS["fetch_log"] if as_text else _DOWNLOAD_SCHEMA)

    pending_df = requests_df.select("data_id").distinct()
    if filesystem.exists(spark, output_dir):
        pending_df = pending_df.join(reader.parquet(output_dir), "data_id", "left_anti")
        if pending_df.isEmpty():
            return reader.parquet(output_dir)
    for batch_df in _split_into_batches(pending_df, site.requests_per_save):
        results_df = site.answer(batch_df, max_open_requests)
        if as_text and "charset" in results_df.columns:
            results_df = results_df.withColumn(
                "body", decode_text("body", "charset")
            ).drop("charset")
        results_df.write.mode("append").parquet(output_dir)
    return reader.parquet(output_dir)


def _split_into_batches(pending_df: DataFrame, size: int | None) -> Iterator[DataFrame]:
    """Split the pending ids into batches of about `size` rows, always yielding at least one."""
    if size is None:
        yield pending_df
        return
    # Store the ids sorted by hash bucket so that each batch reads only its own row groups.
    bucketed_df = pending_df.withColumn(
        "lot", F.pmod(F.xxhash64("data_id"), F.lit(_HASH_BUCKETS))
    )
    bucketed_df = scratch.materialize(bucketed_df.orderBy("lot"), "pending-requests")
    buckets_per_batch = math.ceil(_HASH_BUCKETS * size / max(bucketed_df.count(), size))
    for start in range(0, _HASH_BUCKETS, buckets_per_batch):
        yield bucketed_df.where(
            F.col("lot").between(start, start + buckets_per_batch - 1)
        )
