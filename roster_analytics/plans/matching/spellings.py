"""Suggested fixes for misspelled parties and districts, which split or orphan report rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.text import upper_case
from roster_analytics.operators.edit_distance import (
    cluster_by_single_edits,
    match_within_two_edits,
)
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.plans.refresh.candidates import read_candidates
from roster_analytics.plans.refresh.report import normalise_district_join_key
from roster_analytics.plans.refresh.seats import SEAT_KEY, read_seats
from roster_analytics.sources.scratch import materialize

# Regency and city prefixes that can remain on a name after upper-casing.
_REGENCY_PREFIX_PATTERN = r"\A(KAB\. |KAB |KOTA )"


def cluster_parties(candidates: DataFrame) -> DataFrame:
    """Map each party spelling to the most frequent spelling in its single-edit cluster."""
    spellings = candidates.dropna(subset="partai").groupBy("partai")
    spellings = materialize(
        spellings.agg(F.count("*").alias("records")), "party-spellings"
    )
    members = cluster_by_single_edits(spellings, "partai")
    most_frequent = F.min_by("partai", F.struct(-F.col("records"), "partai"))
    clusters = members.dropna(subset="component").groupBy("component")
    clusters = clusters.agg(
        most_frequent.alias("commonest"), F.count("*").alias("size")
    )
    return null_safe_join(members, clusters, ["component"], "left").select(
        "partai",
        "records",
        F.coalesce("commonest", "partai").alias("canonical_partai"),
        F.coalesce("size", F.lit(1)).alias("spellings"),
    )


def suggest_districts(candidates: DataFrame, seats: DataFrame) -> DataFrame:
    """Suggest the closest seat table district within two edits for each unmatched district name.

    Both must have the same tier and the same last word, which is the district's number: otherwise
    a missing district would be matched to its neighbour.
    """
    seat_keys = materialize(
        seats.select(*SEAT_KEY).dropna().distinct(), "seated-districts"
    )
    district_keys = (
        normalise_district_join_key(candidates).select(*SEAT_KEY).dropna().distinct()
    )
    match_key = F.regexp_replace(
        upper_case(F.col("dapil")), _REGENCY_PREFIX_PATTERN, ""
    )
    unmatched = district_keys.join(seat_keys, SEAT_KEY, "left_anti").withColumn(
        "probe", match_key
    )
    unmatched = materialize(unmatched, "unseated-districts")

    probes = unmatched.withColumn("last_word", F.substring_index("probe", " ", -1))
    options = seat_keys.withColumns(
        {"option": F.col("dapil"), "last_word": F.substring_index("dapil", " ", -1)}
    )
    suggestions = (
        match_within_two_edits(probes, options, ["jenis_dapil", "last_word"])
        .groupBy("jenis_dapil", "probe")
        .agg(
            F.min_by("option", F.struct("distance", "option")).alias("suggested_dapil"),
            F.min("distance").alias("distance"),
            F.count("*").alias("option_count"),
        )
    )
    with_suggestions = unmatched.join(suggestions, ["jenis_dapil", "probe"], "left")
    return with_suggestions.drop("probe").fillna({"option_count": 0})


def party_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map party misspellings that upper-casing doesn't resolve to their canonical spelling."""
    return cluster_parties(read_candidates(spark, data_dir))


def district_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelled district names with no match in the seat table."""
    return suggest_districts(
        read_candidates(spark, data_dir), read_seats(spark, data_dir)
    )
