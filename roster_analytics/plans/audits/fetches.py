"""Fetch log audits: request outcomes, site outages and markup drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.times import period_start, utc_date
from roster_analytics.operators.runs import number_runs
from roster_analytics.plans.refresh.crawling import classify_fetches
from roster_analytics.plans.refresh.responses import (
    CANDIDATE_FIELDS,
    filter_successful_fetches,
    read_fetch_log,
)
from roster_analytics.sources.payloads import count_cell_nodes
from roster_analytics.sources.sites import HTTP_OK
from roster_analytics.sources.tables import read_table


def daily_node_counts(fetch_log: DataFrame) -> DataFrame:
    """Count `cells` and `fetches` by date, candidate field cell and text node count."""
    fetch_date = utc_date(F.col("fetched_at")).alias("fetch_date")
    bodies = filter_successful_fetches(fetch_log).select("fetch_id", fetch_date, "body")
    return (
        count_cell_nodes(bodies, "body", [field.cell for field in CANDIDATE_FIELDS])
        .distinct()
        .groupBy("fetch_date", "cell_no", "node_count")
        .agg(F.sum("cells").alias("cells"), F.count("*").alias("fetches"))
    )


def find_outages(
    fetch_log: DataFrame, period: timedelta, min_districts: int
) -> DataFrame:
    """Find runs of periods in which most requested districts had no successful fetch.

    Counting districts rather than requests prevents a frequently polled or retried district from
    triggering or masking an outage. Periods without requests do not end an outage. Each outage
    must include a period with at least `min_districts` failing districts.
    """
    fetches = fetch_log.select(
        "fetch_id", "data_id", "fetched_at", "http_status"
    ).distinct()
    time_bucket = period_start(F.col("fetched_at"), period).alias("period")
    all_failed = F.count_if(F.col("http_status") == HTTP_OK) == 0
    districts = fetches.groupBy(time_bucket, "data_id").agg(
        F.when(all_failed, F.min("fetched_at")).alias("started_at"),
        F.when(all_failed, F.max("fetched_at")).alias("ended_at"),
        F.when(all_failed, F.count("*")).alias("failures"),
    )
    outage_aggregates = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("failures").alias("failures"),
    ]
    failing_count = F.count("failures")
    periods = districts.groupBy("period").agg(
        *outage_aggregates,
        failing_count.alias("failing"),
        (failing_count * 2 > F.count("*")).alias("is_down")
    )
    return (
        number_runs(periods, [], ["period"], "is_down")
        .filter("is_down")
        .groupBy("run_no")
        .agg(*outage_aggregates, F.max("failing").alias("peak_districts"))
        .filter(F.col("peak_districts") >= min_districts)
        .drop("run_no")
    )


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch by outcome, giving a reason for every dropped response."""
    return classify_fetches(read_fetch_log(spark, data_dir)).drop("fetched_at")


def cell_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily text node counts per response cell, as markup changes silently shift fields."""
    return daily_node_counts(read_fetch_log(spark, data_dir))


def site_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    period_minutes: int = 15,
    min_districts: int = 3
) -> DataFrame:
    """Detect site-wide outages, ignoring isolated district failures."""
    fetch_log = read_table(spark, data_dir, "fetch_log")
    return find_outages(fetch_log, timedelta(minutes=period_minutes), min_districts)
