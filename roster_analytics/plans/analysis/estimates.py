"""Approximate aggregates using mergeable sketches, which shuffle only kilobytes per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.plans.lists import read_party_lists
from roster_analytics.plans.refresh.candidates import read_candidates

PERCENTILES = (5, 10, 25, 50, 75, 90, 95)

# 2**14 registers give a standard error of 0.8%; the quantiles' rank error is 1 in 10,000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashed first so empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
    )


def estimate_reach(candidates: DataFrame) -> DataFrame:
    """Estimate distinct districts and names per party, merging the sketches for a grand total."""
    party_sketches = candidates.groupBy("partai").agg(
        F.count("*").alias("records"),
        _distinct_sketch("dapil").alias("districts"),
        _distinct_sketch("nama").alias("candidate_names"),
    )
    totals = party_sketches.rollup("partai").agg(
        F.when(F.grouping("partai") == 0, "party").otherwise("all").alias("grain"),
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("districts")).alias("districts"),
        F.hll_sketch_estimate(F.hll_union_agg("candidate_names")).alias(
            "candidate_names"
        ),
    )
    return totals.select("grain", *party_sketches.columns)


def estimate_share_quantiles(
    lists: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of `women_share`, one row per tier and percentile `pct`."""
    fractions = [percentile / 100 for percentile in percentiles]
    tiers = lists.groupBy("jenis_dapil").agg(
        F.count("*").alias("lists"),
        F.percentile_approx("women_share", fractions, _QUANTILE_ACCURACY).alias(
            "shares"
        ),
    )
    quantiles = F.map_from_arrays(F.lit(list(percentiles)), "shares")
    return tiers.select("*", F.explode(quantiles).alias("pct", "women_share")).select(
        "jenis_dapil", "pct", "lists", "women_share"
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of districts and candidate names, per party and overall."""
    return estimate_reach(read_candidates(spark, data_dir))


def approx_women_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the share of women across the party lists in each tier."""
    return estimate_share_quantiles(read_party_lists(spark, data_dir))
