"""Party list audits: ballot numbering, unreliable compliance results and sampling for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import WOMEN_SHARE
from roster_analytics.functions.numbers import count_distinct_remainders, floor_divide
from roster_analytics.functions.quota import Share, meets_quota
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.operators.ranking import top_n_per_group
from roster_analytics.plans.lists import head_count_aggregates, party, read_party_lists
from roster_analytics.plans.refresh.candidates import clean_records
from roster_analytics.plans.refresh.report import GROUP_KEY, normalise_district_join_key
from roster_analytics.sources.tables import read_table


def find_misnumbered_lists(records: DataFrame) -> DataFrame:
    """Find lists not numbered exactly 1 to their length, checking each snapshot separately."""
    ballot_number = F.col("no_urut")
    valid_number = F.when(ballot_number >= 1, ballot_number)
    # Track ballot numbers in 64-bit bitmaps, so a typical list shuffles as a single row.
    buckets = records.groupBy(
        "data_id", "fetched_at", party(), floor_divide(valid_number, 64)
    ).agg(
        F.count("*").alias("records"),
        F.count_if(ballot_number.isNull()).alias("unnumbered"),
        F.count_if(ballot_number < 1).alias("below_one"),
        F.count(valid_number).alias("proper"),
        F.zeroifnull(F.max(valid_number)).alias("greatest"),
        count_distinct_remainders(valid_number, 64).alias("different"),
    )
    error_counts = {
        "unnumbered": F.sum("unnumbered"),
        "below_one": F.sum("below_one"),
        "repeated": F.sum("proper") - F.sum("different"),
        "skipped": F.max("greatest") - F.sum("different"),
    }
    totals = (total.alias(name) for name, total in error_counts.items())
    return (
        buckets.groupBy("data_id", "fetched_at", "partai")
        .agg(F.sum("records").alias("records"), *totals)
        .filter(F.greatest(*error_counts) > 0)
    )


def find_pooling_errors(records: DataFrame, share: Share = WOMEN_SHARE) -> DataFrame:
    """Find lists, by request id, whose compliance differs from that of their report group."""
    candidates = normalise_district_join_key(clean_records(records))
    request_totals = candidates.groupBy("data_id", *GROUP_KEY).agg(
        *head_count_aggregates()
    )
    group_totals = request_totals.groupBy(*GROUP_KEY).agg(
        F.sum("candidates").alias("pooled_candidates"),
        F.sum("women").alias("pooled_women"),
        F.count("*").alias("pooled_requests"),
    )
    list_complies = meets_quota(F.col("candidates"), F.col("women"), share)
    group_complies = meets_quota(
        F.col("pooled_candidates"), F.col("pooled_women"), share
    )
    return (
        null_safe_join(
            request_totals, group_totals.filter(F.col("pooled_requests") > 1), GROUP_KEY
        )
        .filter((F.col("candidates") > 0) & (list_complies != group_complies))
        .select(
            "data_id",
            "partai",
            "dapil",
            "jenis_dapil",
            "candidates",
            "women",
            list_complies.alias("complies"),
            "pooled_candidates",
            "pooled_women",
            "pooled_requests",
        )
    )


def find_inconclusive_lists(lists: DataFrame) -> DataFrame:
    """Find lists that comply only if `needed` candidates of unrecognised gender are women."""
    shortfall = F.col("required") - F.col("women")
    return lists.filter(shortfall.between(1, F.col("unrecognised"))).select(
        "data_id",
        "partai",
        "candidates",
        "women",
        "unrecognised",
        shortfall.alias("needed"),
    )


def draw_stratified_sample(lists: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` lists per party and compliance status, adding a sampling `weight`.

    Lists are ordered by a seeded hash, so sampling is uniform within each stratum and
    deterministic regardless of input order, partitioning or task retries.
    """
    stratum_keys = ["partai", "complies"]
    order_by = [
        F.xxhash64(F.lit(seed).cast("long"), "data_id", "partai"),
        F.col("data_id"),
    ]
    sampled = top_n_per_group(
        lists, stratum_keys, order_by, size, "draw_no", "stratum_lists"
    )
    weight = F.col("stratum_lists") / F.least("stratum_lists", F.lit(size))
    return sampled.select(
        *stratum_keys, "draw_no", "data_id", "stratum_lists", weight.alias("weight")
    )


def ballot_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find party lists whose ballot numbers are not unique and consecutive starting from 1."""
    return find_misnumbered_lists(read_table(spark, data_dir, "candidate_records"))


def pooled_verdict_errors(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Find lists whose published compliance is wrong because same-named districts were merged."""
    return find_pooling_errors(read_table(spark, data_dir, "candidate_records"), share)


def uncertain_verdicts(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Find non-compliant lists that would comply if candidates of unrecognised gender were women."""
    return find_inconclusive_lists(read_party_lists(spark, data_dir, share))


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 20,
    seed: int = 1,
    share: Share = WOMEN_SHARE
) -> DataFrame:
    """Draw a reproducible, weighted sample of lists by party and compliance for manual review."""
    return draw_stratified_sample(read_party_lists(spark, data_dir, share), size, seed)
