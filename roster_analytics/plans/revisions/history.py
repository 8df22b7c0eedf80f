"""Crawl history: response versions, ballot slot history and daily quota compliance.

Frequently polled districts can heavily skew the log, so this module never sorts all of a
district's fetches in a single task.
"""

import math

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from roster_analytics.election import WOMEN_SHARE
from roster_analytics.functions.numbers import floor_divide
from roster_analytics.functions.quota import Share, meets_quota
from roster_analytics.functions.times import utc_date
from roster_analytics.operators.copies import deduplicate_within_batches
from roster_analytics.operators.runs import merge_adjoining, number_runs
from roster_analytics.plans.lists import list_total_aggregates
from roster_analytics.plans.refresh.candidates import clean_records
from roster_analytics.plans.refresh.responses import (
    FETCH_ORDER,
    COUNTED_FIELDS,
    filter_successful_fetches,
    get_latest_fetches,
    read_fetch_log,
    count_response_candidates,
    sound_responses,
)
from roster_analytics.sources.publishing import Publisher
from roster_analytics.sources.scratch import materialize
from roster_analytics.sources.tables import read_table

_SLOT_KEY = ["data_id", "partai", "no_urut"]
_CANDIDATE_ATTRIBUTES = ["nama", "jenis_kelamin"]


def _collapse_unchanged_fetches(fetches: DataFrame) -> DataFrame:
    """Collapse each district's consecutive distinct fetches with the same `digest` into one row."""
    digests = fetches.select("data_id", *FETCH_ORDER, "digest").distinct()
    return (
        number_runs(digests, ["data_id"], FETCH_ORDER, "digest")
        .groupBy("data_id", F.col("run_no").alias("version_no"))
        .agg(
            F.min_by("fetch_id", F.struct(*FETCH_ORDER)).alias("first_fetch_id"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("fetches"),
        )
    )


def _with_first_fetch(
    versions: DataFrame, fetches: DataFrame, payload_col: str
) -> DataFrame:
    """Join the large `payload_col` from each version's first fetch.

    Deduplication and the join share one shuffle. Aggregating before it would make each scan task
    sort its entire input uncompressed. Heavily duplicated input must therefore be reduced upstream,
    during decoding or with `deduplicate_within_batches`.
    """
    payloads = fetches.repartition("fetch_id").groupBy(
        F.col("fetch_id").alias("first_fetch_id")
    )
    payloads = payloads.agg(F.first(payload_col).alias(payload_col))
    return payloads.join(versions.hint("merge"), "first_fetch_id")


def compact_log(log: DataFrame) -> DataFrame:
    """Return one row, with its `body`, per run of consecutive identical responses for a district.

    Runs are detected from SHA-256 digests, which keeps the full bodies out of that step.
    """
    responses = filter_successful_fetches(log).filter(F.col("body").isNotNull())
    versions = _collapse_unchanged_fetches(
        responses.withColumn("digest", F.sha2("body", 256))
    )
    payloads = responses.select("fetch_id", "body").filter(
        F.col("fetch_id").isNotNull()
    )
    return (
        _with_first_fetch(
            versions, deduplicate_within_batches(payloads, "fetch_id"), "body"
        )
        .select(
            *versions.columns,
            F.octet_length("body").cast("long").alias("body_bytes"),
            "body",
        )
        .withColumn("version_no", F.col("version_no").cast("int"))
    )


def _build_snapshots(log: DataFrame) -> tuple[DataFrame, int]:
    """Return the fetches that yield `records`, each with a `digest`, and the total record count."""
    snapshots = sound_responses(log, keep=("partai", "no_urut", *_CANDIDATE_ATTRIBUTES))
    observation = Observation()
    snapshots = snapshots.observe(
        observation, F.zeroifnull(F.sum(F.size("records"))).alias("records")
    )
    snapshots = materialize(
        snapshots.withColumn("digest", F.xxhash64("records")), "snapshots"
    )
    return snapshots, observation.get["records"]


def _build_list_versions(snapshots: DataFrame) -> DataFrame:
    """Build each district's versions with `records` and `valid_to`, the next version's start."""
    versions = materialize(_collapse_unchanged_fetches(snapshots), "versions")
    next_versions = versions.select(
        "data_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("first_seen").alias("valid_to"),
    )
    periods = versions.join(next_versions, ["data_id", "version_no"], "left")
    return _with_first_fetch(periods, snapshots, "records")


def _extract_slot_candidates(versions: DataFrame) -> DataFrame:
    """Return one row per version and ballot slot, with the candidate from the slot's first row."""
    version_cols = versions.drop("records").columns
    rows = versions.select(*version_cols, F.posexplode("records")).select(
        *version_cols, "pos", "col.*"
    )
    slots = clean_records(rows).groupBy(*version_cols, "partai", "no_urut")
    return slots.agg(
        *(F.min_by(name, "pos").alias(name) for name in _CANDIDATE_ATTRIBUTES)
    )


def slot_history(
    log: DataFrame, versions_per_block: int = 1024, records_per_task: int = 250_000
) -> DataFrame:
    """Build an SCD Type 2 history: one row per ballot slot, candidate and continuous period.

    Consecutive responses with identical records are first collapsed into versions, so an unchanged
    list is exploded only once. Versions are shuffled in blocks before being exploded, then merged
    into spans within each block. Only the two spans at a block's boundaries are then merged with
    spans from the slot's other blocks.

    Both merges use one task per `records_per_task` records, so a longer log increases task count
    rather than task size. Adaptive execution would size partitions by compressed bytes, which
    greatly underestimates the size of the lists once they are exploded and sorted.
    """
    snapshots, record_count = _build_snapshots(log)
    parallelism = log.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(record_count / records_per_task))

    version_no = F.col("version_no")
    first_no = F.col("first_no")
    last_no = F.col("last_no")
    block = floor_divide(version_no, versions_per_block)
    versions = _build_list_versions(snapshots).withColumn("block", block)
    slot_candidates = _extract_slot_candidates(
        versions.repartition(num_partitions, "data_id", "block")
    )

    span_aggregates = [
        F.min_by("first_fetch_id", first_no).alias("first_fetch_id"),
        F.min("first_seen").alias("first_seen"),
        F.max_by("valid_to", last_no).alias("valid_to"),
        F.sum("fetches").alias("fetches"),
    ]
    spans = slot_candidates.withColumns({"first_no": version_no, "last_no": version_no})
    spans = merge_adjoining(
        spans, [*_CANDIDATE_ATTRIBUTES, *_SLOT_KEY, "block"], span_aggregates
    )
    at_block_boundary = (first_no % versions_per_block == 0) | (
        (last_no + 1) % versions_per_block == 0
    )
    spans = spans.withColumn("apart", F.when(~at_block_boundary, first_no))
    merge_key = [*_CANDIDATE_ATTRIBUTES, *_SLOT_KEY, "apart"]
    return merge_adjoining(
        spans.repartition(num_partitions, *merge_key), merge_key, span_aggregates
    ).select(
        *_SLOT_KEY,
        "first_fetch_id",
        *_CANDIDATE_ATTRIBUTES,
        F.col("first_seen").alias("valid_from"),
        "valid_to",
        F.col("fetches").alias("snapshots"),
    )


def compute_daily_compliance(log: DataFrame, share: Share = WOMEN_SHARE) -> DataFrame:
    """Compute each party's end-of-day totals for every day with a fetch.

    Each list is carried forward until it is replaced. Lists are aggregated by validity period
    before the totals are exploded into days, which avoids duplicating every list for each day.
    """
    day = utc_date(F.col("fetched_at")).alias("day")
    responses = sound_responses(log, COUNTED_FIELDS).select("*", day)
    daily_latest = get_latest_fetches(responses, ["data_id", "day"])
    # With one row per district and day, window partitions are bounded by the number of crawl days.
    district_window = Window.partitionBy("data_id").orderBy("day")
    daily_latest = daily_latest.withColumn(
        "replaced_on", F.lead("day").over(district_window)
    )

    period_cols = ["day", "replaced_on"]
    totals = (
        count_response_candidates(daily_latest)
        .withColumn("complies", meets_quota(F.col("candidates"), F.col("women"), share))
        .groupBy(*period_cols, "partai")
        .agg(*list_total_aggregates())
    )

    crawl_days = log.select(day).distinct().agg(F.collect_list("day")).scalar()
    start, end = map(F.col, period_cols)
    days_in_period = F.filter(
        "crawl_days", lambda date: (date >= start) & (end.isNull() | (date < end))
    )
    sums = (
        F.sum(name).alias(name) for name in totals.drop(*period_cols, "partai").columns
    )
    return (
        totals.withColumn("crawl_days", crawl_days)
        .withColumn("as_of_date", F.explode(days_in_period))
        .groupBy("as_of_date", "partai")
        .agg(*sums)
    )


def compact_fetch_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the response archive to one body per run of consecutive identical responses."""
    archive = compact_log(read_table(spark, data_dir, "fetch_log"))
    return (
        Publisher(spark, output_dir).publish("response_archive", archive).drop("body")
    )


def ballot_slot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the candidate history of each ballot slot, with each version's validity period."""
    history = slot_history(read_fetch_log(spark, data_dir))
    return Publisher(spark, output_dir).publish("ballot_slot_history", history)


def daily_compliance_trend(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Show each party's quota compliance as of the end of each crawl day."""
    return compute_daily_compliance(read_fetch_log(spark, data_dir), share)
