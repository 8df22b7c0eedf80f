"""Trace the transformations from candidate records to the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import WOMEN_SHARE
from roster_analytics.functions.candidates import clean_gender
from roster_analytics.functions.districts import seat_district
from roster_analytics.functions.numbers import safe_divide
from roster_analytics.functions.quota import (
    Share,
    quota_multiple,
    quota_target,
    women_required,
)
from roster_analytics.plans.lists import party, read_party_lists
from roster_analytics.plans.refresh.candidates import read_candidates
from roster_analytics.plans.refresh.report import (
    join_seats,
    build_count_aggregates,
    aggregate_report_groups,
)
from roster_analytics.plans.refresh.seats import read_seats
from roster_analytics.plans.traces.rules import trace_rule
from roster_analytics.sources.tables import read_table


def party_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the normalised party name published for each raw value."""
    return trace_rule(
        read_table(spark, data_dir, "candidate_records"), ["partai"], cleaned=party()
    )


def gender_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the normalised gender published for each raw value."""
    records = read_table(spark, data_dir, "candidate_records")
    return trace_rule(
        records, ["jenis_kelamin"], cleaned=clean_gender(F.col("jenis_kelamin"))
    )


def district_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the seat table join key for each raw district name."""
    records = read_table(spark, data_dir, "candidate_records")
    return trace_rule(records, ["dapil"], seat_dapil=seat_district(F.col("dapil")))


def district_names_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct district names per tier to help diagnose coverage warnings."""
    by_tier = read_candidates(spark, data_dir).groupBy("jenis_dapil")
    return by_tier.agg(F.count_distinct("dapil").alias("district_names"))


def genders_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates, women and men per tier, as control totals for the report."""
    return (
        read_candidates(spark, data_dir)
        .groupBy("jenis_dapil")
        .agg(*build_count_aggregates())
    )


def counted_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the report groups and their counts before the seat join, which can duplicate rows."""
    return aggregate_report_groups(read_candidates(spark, data_dir))


def seated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the report groups joined to the seat table, before metrics are computed."""
    return join_seats(counted_groups(spark, data_dir), read_seats(spark, data_dir))


def measured_lists(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Show every party list with the counts and derived metrics used by downstream analyses."""
    return read_party_lists(spark, data_dir, share)


def fill_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the fill ratio for each distinct combination of candidate count and seat count."""
    input_cols = ["candidates", "jumlah_kursi"]
    return trace_rule(
        seated_groups(spark, data_dir), input_cols, fill=safe_divide(*input_cols)
    )


def quota_targets(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Show the quota target, as a number of candidates, for each distinct list size."""
    target = quota_target(F.col("candidates"), share)
    return trace_rule(counted_groups(spark, data_dir), ["candidates"], target=target)


def quota_minimums(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Show the minimum number of women required by the quota for each distinct list size."""
    required = women_required(F.col("candidates"), share)
    return trace_rule(
        counted_groups(spark, data_dir), ["candidates"], required=required
    )


def quota_statuses(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Show the quota status for each distinct combination of list size and number of women."""
    status = quota_multiple(F.col("candidates"), F.col("women"), share)
    return trace_rule(
        counted_groups(spark, data_dir), ["candidates", "women"], status=status
    )
