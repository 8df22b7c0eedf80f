"""Candidate name matching. Results need review, since different people can share a name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.candidates import (
    has_name_key,
    is_male,
    is_female,
    name_key,
)
from roster_analytics.operators.edit_distance import cluster_by_single_edits
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.operators.trigram_similarity import find_similar_pairs
from roster_analytics.plans.lists import party
from roster_analytics.plans.refresh.districts import with_province
from roster_analytics.sources.scratch import materialize
from roster_analytics.sources.tables import read_table

# Keys tracked per potentially frequent key. Spark limits a sketch to a million tracked items.
_TRACKED_PER_FREQUENT_KEY = 16
_MAX_INVERSE_FREQUENCY = 1_000_000 // _TRACKED_PER_FREQUENT_KEY
# Per-task sketches are first merged into at most this many buckets, so no task merges them all.
_MERGE_BUCKETS = 512


def named_records(records: DataFrame) -> DataFrame:
    """Keep the records with a valid name and add `name_key`."""
    name = F.col("nama")
    return records.filter(has_name_key(name)).withColumn("name_key", name_key(name))


def count_names_by_province(records: DataFrame, district_codes: DataFrame) -> DataFrame:
    """Count records per `provinsi` and `name_key`."""
    district_counts = named_records(records).groupBy("data_id", "name_key").count()
    enriched = with_province(district_counts, district_codes)
    return enriched.groupBy("provinsi", "name_key").agg(F.sum("count").alias("records"))


def find_frequent_names(records: DataFrame, one_in: int) -> DataFrame:
    """Find name keys that occur in at least 1/`one_in` of named records, using top-k sketches.

    Nearly all names are unique, so counting them exactly would shuffle the whole table. Instead
    each task keeps a fixed-size sketch, and the sketches are merged in two stages. There are no
    false negatives, and counts are overestimated by at most a fifth of the threshold.
    """
    if not 1 <= one_in <= _MAX_INVERSE_FREQUENCY:
        raise ValueError(f"one_in must lie between 1 and {_MAX_INVERSE_FREQUENCY}")
    capacity = F.lit(one_in * _TRACKED_PER_FREQUENT_KEY)
    top_k = F.lit(one_in * 2)
    sketches = (
        named_records(records)
        .groupBy(F.spark_partition_id() % _MERGE_BUCKETS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("name_key"), capacity
            ).alias("sketch"),
            F.count("*").alias("records"),
        )
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), capacity)
    # Merging fails on empty input. Grouping by a constant yields no groups in that case.
    overall = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        F.sum("records").alias("total_records"),
    )
    keys = overall.select(
        F.inline("top").alias("name_key", "estimated_records"), "total_records"
    )
    return keys.filter(F.col("estimated_records") * one_in >= F.col("total_records"))


def find_repeated_names(records: DataFrame) -> DataFrame:
    """Find name keys that appear on multiple lists, with their list, district and party counts."""
    gender = F.col("jenis_kelamin")
    gender_flags = [is_male(gender).alias("man"), is_female(gender).alias("woman")]
    candidacies = (
        named_records(records)
        .select("name_key", "data_id", party(), *gender_flags)
        .distinct()
    )
    # Most names occur once. Dropping those first keeps them out of the three distinct counts.
    repeated_keys = candidacies.groupBy("name_key").count().filter(F.col("count") > 1)
    return (
        null_safe_join(candidacies, repeated_keys, ["name_key"])
        .groupBy("name_key")
        .agg(
            F.count_distinct(F.struct("data_id", "partai")).alias("lists"),
            F.count_distinct("data_id").alias("districts"),
            F.count_distinct("partai").alias("parties"),
            (F.bool_or("man") & F.bool_or("woman")).alias("gender_conflict"),
        )
        .filter(F.col("lists") > 1)
    )


def cluster_spellings(names: DataFrame, min_length: int) -> DataFrame:
    """Cluster each province's name keys by chains of single edits, and add cluster totals.

    Short names are excluded, since one edit often turns them into a different person's name.
    `names` is the output of `count_names_by_province`, preferably materialized.
    """
    names = names.filter(F.length("name_key") >= min_length)
    members = cluster_by_single_edits(names, "name_key", ["provinsi"]).dropna(
        subset="component"
    )
    cluster_columns = ["provinsi", "component"]
    clusters = members.groupBy(*cluster_columns).agg(
        F.min("name_key").alias("cluster_key"),
        F.count("*").alias("cluster_keys"),
        F.sum("records").alias("cluster_records"),
    )
    return null_safe_join(members, clusters, cluster_columns).drop(
        "records", "component"
    )


def frequent_candidate_names(
    spark: SparkSession, data_dir: str, *, one_in: int = 5000
) -> DataFrame:
    """Find high-frequency names and placeholders that would skew name matching."""
    return find_frequent_names(read_table(spark, data_dir, "candidate_records"), one_in)


def multiple_candidacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that appear on more than one party list, as possible duplicate candidacies."""
    return find_repeated_names(read_table(spark, data_dir, "candidate_records"))


def _read_names(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "candidate_records")
    names = count_names_by_province(
        records, read_table(spark, data_dir, "district_codes")
    )
    return materialize(names, "names")


def similar_candidate_names(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Find pairs of similar names within a province that may refer to the same person."""
    pairs = find_similar_pairs(
        _read_names(spark, data_dir), "name_key", ["provinsi"], threshold
    )
    return pairs.withColumnsRenamed({"text_a": "name_a", "text_b": "name_b"})


def candidate_identity_clusters(
    spark: SparkSession, data_dir: str, *, min_length: int = 12
) -> DataFrame:
    """Cluster likely spelling variants of a candidate's name, linked by chains of single edits."""
    return cluster_spellings(_read_names(spark, data_dir), min_length)
