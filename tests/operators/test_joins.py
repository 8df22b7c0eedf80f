from collections import Counter

from pyspark.sql import functions as F

from roster_analytics.operators.joins import null_safe_join, salted_join
from tests.support.tables import assert_same_rows, get_executed_plan


def test_null_key_matches_null_but_not_empty_string(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "a")], "id int, key string")
    summary = spark.createDataFrame([(None, 10), ("a", 30)], "key string, total int")
    expected = [(1, None, 10), (2, "", None), (3, "a", 30)]
    assert_same_rows(null_safe_join(df, summary, ["key"], "left"), expected)
    assert_same_rows(null_safe_join(df, summary, ["key"], "left_anti"), [(2, "")])


def test_join_without_keys_adds_global_aggregate_to_every_row(spark):
    df = spark.range(2)
    assert_same_rows(null_safe_join(df, df.groupBy().count(), []), [(0, 2), (1, 2)])


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 90_000, numPartitions=8).withColumn("key", key)
    summary = df.groupBy("key").count()
    assert "skew=true" in get_executed_plan(null_safe_join(df, summary, ["key"]))


def test_salted_join_returns_each_pair_once_and_distributes_skewed_key(spark):
    sizes = {"hot": (60, 12), "cold": (2, 1)}
    left, right = (
        [
            (key, row_id, *size)
            for key, size in sizes.items()
            for row_id in range(size[side])
        ]
        for side in (0, 1)
    )
    joined = salted_join(
        spark.createDataFrame(left, ["key", "a", "lefts", "rights"]),
        spark.createDataFrame(right, ["key", "b", "lefts", "rights"]),
        ["key"],
        ("lefts", "rights"),
        rows_per_salt=5,
    )
    pairs = [
        (key, a, b)
        for key, a, *_ in left
        for right_key, b, *_ in right
        if key == right_key
    ]
    assert_same_rows(joined, pairs)
    partition_sizes = Counter(
        row[0] for row in joined.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(pairs) / 3
