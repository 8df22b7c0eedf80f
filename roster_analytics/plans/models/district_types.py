"""K-means clustering of districts by competition, list length and representation of women."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.numbers import safe_divide
from roster_analytics.plans.lists import read_party_lists
from roster_analytics.sources.scratch import materialize

FEATURES = ("lists", "mean_length", "women_share", "compliance_rate")


def profile_districts(lists: DataFrame) -> DataFrame:
    """Compute the four clustering features for each `data_id`."""
    return lists.groupBy("data_id").agg(
        F.count("*").alias("lists"),
        F.avg("candidates").alias("mean_length"),
        safe_divide(F.sum("women"), F.sum("candidates")).alias("women_share"),
        F.avg(F.col("complies").cast("double")).alias("compliance_rate"),
    )


def cluster_profiles(profiles: DataFrame, types: int, seed: int) -> DataFrame:
    """Add `cluster_no` by k-means on the standardised features; a constant feature becomes 0."""
    profiles = materialize(profiles, "district-profiles")
    stat_aggregates = (F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    feature_stats = profiles.agg(*stat_aggregates).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles.withColumn("cluster_no", F.lit(0))

    standardised = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    points = profiles.withColumn("features", array_to_vector(F.array(*standardised)))
    model = KMeans(k=types, seed=seed, tol=0.02, predictionCol="cluster_no").fit(points)
    return model.transform(points).drop("features")


def district_profile_clusters(
    spark: SparkSession, data_dir: str, *, types: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster districts by competition, list length and representation of women."""
    return cluster_profiles(
        profile_districts(read_party_lists(spark, data_dir)), types, seed
    )
