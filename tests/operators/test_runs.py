import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from roster_analytics.operators.runs import merge_adjoining, number_runs
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize("bands", [1, 7, 60])
def test_run_numbers_are_independent_of_partition_count(spark, configure, bands):
    configure(
        {
            "spark.sql.shuffle.partitions": str(bands),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(bands)
    rows, expected = [], []
    for key, length in [("hot", 90), (None, 9), ("single", 1)]:
        steps = sorted(rng.sample(range(200), length))
        sequence = [(key, step, rng.choice("aaab")) for step in steps]
        rows += sequence
        for run_no, (_, run) in enumerate(
            groupby(sequence, lambda row: row[2]), start=1
        ):
            expected += [(*row, run_no) for row in run]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, step int, value string")
    assert_same_rows(number_runs(df, ["key"], ["step"], "value"), expected)


def test_merges_only_contiguous_spans(spark):
    spans = [
        ("a", 4, 4, 1),
        ("a", 1, 3, 2),
        ("a", 6, 7, 4),
        ("a", 8, 9, 8),
        ("b", 5, 5, 16),
    ]
    df = spark.createDataFrame(
        spans, "key string, first_no int, last_no int, weight int"
    )
    merged = merge_adjoining(df, ["key"], [F.sum("weight")])
    assert_same_rows(merged, [("a", 3, 1, 4), ("a", 12, 6, 9), ("b", 16, 5, 5)])
