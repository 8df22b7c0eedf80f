import random

from pyspark.sql import functions as F

from roster_analytics.operators.ranking import (
    top_n_per_group,
    rank_descending,
    add_running_totals,
)
from tests.support.tables import assert_same_rows, get_executed_plan

KEYS = ["hot", "hot", "cold", None]


def test_running_totals_accumulate_across_buckets_and_include_ties(spark):
    rng = random.Random(1)
    positions = [
        *range(-3, 9),
        *range(10**6, 10**6 + 5),
        -(2**63),
        2**63 - 2,
        2**63 - 1,
    ]
    rows = [
        (rng.choice(KEYS), rng.choice(positions), rng.randrange(9)) for _ in range(120)
    ]
    df = spark.createDataFrame(rows, "key string, place bigint, amount int")
    expected = [
        (
            *row,
            sum(amount for key, pos, amount in rows if key == row[0] and pos <= row[1]),
        )
        for row in rows
    ]
    assert_same_rows(
        add_running_totals(df, ["key"], F.col("place"), {"total": "amount"}), expected
    )


def test_ties_share_a_rank_and_null_scores_are_unranked(spark):
    rng = random.Random(2)
    scores = [0.0, 0.25, 0.2500001, 0.2500002, 1.0, 1e12, -4.0, None]
    rows = [(rng.choice(KEYS), rng.choice(scores)) for _ in range(80)]

    def expected_rank(key, score):
        group_scores = [
            other for group, other in rows if group == key and other is not None
        ]
        return (
            None if score is None else 1 + sum(other > score for other in group_scores)
        )

    df = spark.createDataFrame(rows, "key string, score double")
    ranked = rank_descending(df, ["key"], "score", "rank")
    assert_same_rows(ranked, [(*row, expected_rank(*row)) for row in rows])


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn(
        "key", F.when(F.col("id") > 0, "hot")
    )
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 2, "place", "size")
    assert_same_rows(top_df, [(99, "hot", 1, 99), (98, "hot", 2, 99), (0, None, 1, 1)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
