"""Streaming jobs that monitor crawl progress, hourly health and failure bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_analytics.functions.districts import tier_of_request
from roster_analytics.functions.times import to_microseconds, period_start
from roster_analytics.operators.copies import deduplicate_stream
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.plans.refresh.districts import get_expected_requests
from roster_analytics.sources.publishing import Publisher, pin_settings, run_key
from roster_analytics.sources.sites import HTTP_OK
from roster_analytics.sources.tables import read_table, table_path
from roster_analytics.streaming.log_stream import LogStream

_PROGRESS_BUCKETS = 1024


def _with_bucket(df: DataFrame) -> DataFrame:
    """Add a hash bucket of `data_id` and sort each partition by it to enable data skipping."""
    bucket = F.pmod(F.hash("data_id"), F.lit(_PROGRESS_BUCKETS))
    return df.withColumn("bucket", bucket).sortWithinPartitions("bucket")


def get_first_success_times(log_df: DataFrame) -> DataFrame:
    """Return each attempted `data_id` with its first HTTP 200 time, if any, as `answered_at`."""
    success_time = F.when(F.col("http_status") == HTTP_OK, F.col("fetched_at"))
    return log_df.groupBy("data_id").agg(F.min(success_time).alias("answered_at"))


def progress_by_bucket(requests_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    """Count expected, attempted and successful requests per bucket and tier.

    `attempts_df` holds the output of `get_first_success_times`.
    """
    flagged_df = attempts_df.select(
        "data_id", "answered_at", F.lit(True).alias("was_tried")
    )
    return (
        requests_df.join(flagged_df, "data_id", "left")
        .groupBy("bucket", tier_of_request(F.col("data_id")).alias("jenis_dapil"))
        .agg(
            F.count("*").alias("expected"),
            F.count("was_tried").alias("tried"),
            F.count("answered_at").alias("answered"),
            F.max("answered_at").alias("last_progress_at"),
        )
    )


def progress_by_tier(buckets_df: DataFrame) -> DataFrame:
    """Roll up the subtotals from `progress_by_bucket` by tier."""
    sums = (F.sum(name).alias(name) for name in ("expected", "tried", "answered"))
    latest = F.max("last_progress_at").alias("last_progress_at")
    return buckets_df.groupBy("jenis_dapil").agg(*sums, latest)


def _deduplicate_fetches(log_df: DataFrame) -> DataFrame:
    return deduplicate_stream(log_df.drop("body", "error_text"), "fetch_id")


def compute_hourly_health(log_df: DataFrame) -> DataFrame:
    """Aggregate fetch outcome counts and latency per UTC hour and tier."""
    status = F.col("http_status")
    hour = period_start(F.col("fetched_at"), timedelta(hours=1))
    return (
        _deduplicate_fetches(log_df)
        .groupBy(
            hour.alias("hour_start"),
            tier_of_request(F.col("data_id")).alias("jenis_dapil"),
        )
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(status == HTTP_OK).alias("answered"),
            F.count_if(status.isNull()).alias("no_reply"),
            F.count_if(status != HTTP_OK).alias("bad_status"),
            F.avg("elapsed_ms").alias("mean_ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )


def failures_by_period(log_df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate each district's failures over tumbling windows (periods) of length `gap`.

    All failures in a period belong to the same burst. Unlike bursts, these aggregates are
    order-independent and never merged, so a late row updates only one of them, and a continuously
    failing district is spread across many keys.
    """
    failures_df = _deduplicate_fetches(
        log_df.filter(~F.col("http_status").eqNullSafe(HTTP_OK))
    )
    return failures_df.groupBy(
        "data_id", period_start(F.col("fetched_at"), gap).alias("period")
    ).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count("*").alias("failures"),
        F.count_if(F.isnull("http_status")).alias("no_reply"),
    )


def sessionise_failures(periods_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge periods with failures at most `gap` apart into bursts, dropping isolated failures.

    Each window partition has one row per period, so its size is bounded by the crawl duration.
    """
    window = Window.partitionBy("data_id").orderBy("period")
    idle_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(window)
    )
    return (
        periods_df.withColumn("after_pause", idle_micros > to_microseconds(gap))
        .withColumn("burst_no", F.count_if("after_pause").over(window))
        .groupBy("data_id", "burst_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.sum("no_reply").alias("no_reply"),
        )
        .filter(F.col("failures") > 1)
        .drop("burst_no")
    )


def stream_coverage_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track how many expected districts per tier have been attempted and fetched successfully.

    The state is one timestamp per district and tolerates duplicates and late rows. The expected ids
    are bucketed and written once. Each micro-batch recomputes only the affected buckets, then
    updates the table `coverage_progress/tiers` from the bucket subtotals.
    """
    stream = LogStream(spark, "coverage_progress", data_dir, output_dir, poll_seconds)
    sheet_key = run_key(spark, [table_path(data_dir, "district_codes")])
    requests_df = _with_bucket(
        get_expected_requests(read_table(spark, data_dir, "district_codes"))
    )
    requests_df = Publisher(spark, stream.folder, sheet_key).publish(
        "expected", requests_df
    )

    attempts_df = get_first_success_times(stream.log)
    attempts_table = stream.table(
        "tried", ["bucket", "data_id"], _with_bucket(attempts_df).schema
    )
    all_buckets_df = progress_by_bucket(requests_df, attempts_table.read())
    buckets_table = stream.table(
        f"buckets/{sheet_key}", ["bucket"], all_buckets_df.schema
    )
    tiers_table = stream.table(
        "tiers", ["jenis_dapil"], progress_by_tier(all_buckets_df).schema
    )
    if not buckets_table.version():
        tiers_table.replace(
            progress_by_tier(all_buckets_df), cleared_keys=tiers_table.read()
        )
        buckets_table.create_if_absent(all_buckets_df)

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = _with_bucket(batch_df).persist()
        try:
            attempts_table.replace(batch_df)
            is_affected = F.col("bucket").isin(
                batch_df.select(F.collect_set("bucket")).first()[0]
            )
        finally:
            batch_df.unpersist()
        buckets_table.replace(
            progress_by_bucket(
                requests_df.filter(is_affected),
                attempts_table.read().filter(is_affected),
            )
        )
        tiers_table.replace(progress_by_tier(buckets_table.read()))

    stream.apply_changes(attempts_df, upsert_batch)
    return tiers_table.read()


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track request counts, failures and latency per hour and tier during a crawl.

    Each micro-batch upserts the affected hours into the table `fetch_health/hours`.
    """
    stream = LogStream(spark, "fetch_health", data_dir, output_dir, poll_seconds)
    health_df = compute_hourly_health(stream.log)
    hours_table = stream.table("hours", ["hour_start", "jenis_dapil"], health_df.schema)
    stream.apply_changes(health_df, hours_table.replace)
    return hours_table.read()


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: int = 10,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Detect bursts of failed requests per district, including ongoing bursts.

    Each micro-batch rewrites the affected districts' bursts in the table `failure_bursts/bursts`.
    """
    stream = LogStream(spark, "failure_bursts", data_dir, output_dir, poll_seconds)
    pin_settings(spark, stream.folder, gap_minutes=gap_minutes)
    gap = timedelta(minutes=gap_minutes)
    periods_df = failures_by_period(stream.log, gap)
    periods_table = stream.table("periods", ["data_id", "period"], periods_df.schema)
    bursts_table = stream.table(
        "bursts", ["data_id"], sessionise_failures(periods_table.read(), gap).schema
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            periods_table.replace(batch_df)
            districts_df = batch_df.select("data_id").distinct()
            affected_df = null_safe_join(
                periods_table.read(), districts_df, ["data_id"], "left_semi"
            )
            bursts_table.replace(sessionise_failures(affected_df, gap))
        finally:
            batch_df.unpersist()

    stream.apply_changes(periods_df, upsert_batch)
    return bursts_table.read()
