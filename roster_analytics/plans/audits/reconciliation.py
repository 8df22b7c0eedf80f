"""Audits that reconcile candidates against the seat table and the expected requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.operators.joins import null_safe_join
from roster_analytics.plans.refresh.candidates import clean_records, read_candidates
from roster_analytics.plans.refresh.districts import get_expected_requests
from roster_analytics.plans.refresh.report import GROUP_KEY, normalise_district_join_key
from roster_analytics.plans.refresh.seats import (
    SEAT_KEY,
    read_seats,
    summarise_seat_keys,
)
from roster_analytics.sources.tables import read_table


def find_ambiguous_keys(records: DataFrame, seats: DataFrame) -> DataFrame:
    """Find duplicate seat keys, counting the requests they merge and the report rows they add."""
    ambiguous_keys = summarise_seat_keys(seats.dropna(subset="dapil")).filter(
        F.col("seat_rows") > 1
    )
    lists = (
        normalise_district_join_key(clean_records(records))
        .select("data_id", *GROUP_KEY)
        .distinct()
    )
    affected_counts = (
        null_safe_join(lists, ambiguous_keys, SEAT_KEY, "left_semi")
        .groupBy(*SEAT_KEY)
        .agg(
            F.count_distinct("data_id").alias("pooled_requests"),
            # Wrap in a struct so that a null party is counted too.
            F.count_distinct(F.struct("partai")).alias("report_groups"),
        )
    )
    return (
        ambiguous_keys.join(affected_counts, SEAT_KEY, "left")
        .fillna(0, ["pooled_requests", "report_groups"])
        .withColumn("extra_rows", F.col("report_groups") * (F.col("seat_rows") - 1))
    )


def find_unmatched_districts(candidates: DataFrame, seats: DataFrame) -> DataFrame:
    """Find districts present in only one of the two tables. Null names never match."""
    candidate_counts = (
        normalise_district_join_key(candidates)
        .groupBy(*SEAT_KEY)
        .agg(F.count("*").alias("listed_rows"))
    )
    joined = candidate_counts.join(summarise_seat_keys(seats), SEAT_KEY, "full")
    listed_rows = F.col("listed_rows")
    seat_rows = F.col("seat_rows")
    problem = F.when(seat_rows.isNull(), "no_seats").when(
        listed_rows.isNull(), "no_candidates"
    )
    return joined.filter(problem.isNotNull()).select(
        problem.alias("problem"),
        *SEAT_KEY,
        F.coalesce(listed_rows, seat_rows).alias("row_count")
    )


def audit_request_coverage(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Classify each `data_id` as 'covered', 'missing' or 'unexpected', with counts."""
    # Pre-aggregate the records, because two distinct counts expand each input row into three.
    partial_counts = records.groupBy("data_id", "fetched_at", "dapil").count()
    collected = partial_counts.groupBy("data_id").agg(
        F.sum("count").alias("records"),
        F.count_distinct("fetched_at").alias("collections"),
        F.count_distinct("dapil").alias("district_names"),
    )
    coverage = (
        F.when(F.isnull("records"), "missing")
        .when(F.isnull("expected"), "unexpected")
        .otherwise("covered")
    )
    return (
        requests.withColumn("expected", F.lit(True))
        .join(collected, "data_id", "full")
        .select(
            "data_id",
            coverage.alias("coverage"),
            "records",
            "collections",
            "district_names",
        )
        .fillna(0)
    )


def ambiguous_seat_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find district names with multiple seat rows, and how they merge and duplicate report rows."""
    records = read_table(spark, data_dir, "candidate_records")
    return find_ambiguous_keys(records, read_seats(spark, data_dir))


def unmatched_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the districts that have candidates but no seat row, or seats but no candidates."""
    return find_unmatched_districts(
        read_candidates(spark, data_dir), read_seats(spark, data_dir)
    )


def coverage_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report covered, missing and unexpected districts by request id."""
    requests = get_expected_requests(read_table(spark, data_dir, "district_codes"))
    return audit_request_coverage(
        read_table(spark, data_dir, "candidate_records"), requests
    )
