import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roster_analytics.llm.packing import optimal_boundaries, pack_into_batches
from tests.support.tables import assert_same_rows

LENGTHS_SCHEMA = "doc_id long, n_tokens long"
HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=9
)


def total_padded_length(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(1, 5))
def test_optimal_boundaries_minimise_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        splits
        for size in range(num_buckets)
        for splits in combinations(shorter_lengths, size)
    )
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert total_padded_length(histogram, boundaries) == min(
        total_padded_length(histogram, [*c, max_length]) for c in candidates
    )


def test_batches_are_full_within_budget_and_cover_all_tokens(spark, configure):
    rng = random.Random(0)
    lengths = [rng.choice([17, rng.randint(1, 300)]) for _ in range(3000)] + [100_000]
    df = spark.createDataFrame(list(enumerate(lengths)), LENGTHS_SCHEMA)
    options = dict(max_length=128, buckets=4, token_budget=1000)
    rows = pack_into_batches(df, **options).collect()

    batches = defaultdict(list)
    tokens_by_doc = Counter()
    for row in sorted(rows):
        assert row.start == tokens_by_doc[row.doc_id] == row.piece * 128
        tokens_by_doc[row.doc_id] += row.n_tokens
        batches[row.batch_id].append(row)
    assert tokens_by_doc == dict(enumerate(lengths))
    assert sorted(batches) == list(range(len(batches)))
    histogram = Counter(row.n_tokens for row in rows)
    optimal_total = total_padded_length(histogram, optimal_boundaries(histogram, 4))
    assert sum(row.padded_length for row in rows) == optimal_total
    for batch_id, batch in batches.items():
        (padded_length,) = {row.padded_length for row in batch}
        is_last = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].padded_length > padded_length
        )
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) == 1000 // padded_length or (
            is_last and len(batch) < 1000 // padded_length
        )
        assert all(row.n_tokens <= padded_length for row in batch)

    configure({"spark.sql.shuffle.partitions": "37"})
    assert_same_rows(pack_into_batches(df.repartition(5), **options), rows)


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 5), (4, 5), (4, 5)]
    df = spark.createDataFrame(rows, LENGTHS_SCHEMA).selectExpr(
        "*", "'x' AS bucket", "'y' AS length"
    )
    plan_df = pack_into_batches(df)
    expected = [
        (1, 0, None),
        (2, 0, None),
        (3, 0, None),
        (None, 5, 0),
        (4, 5, 0),
        (4, 5, 0),
    ]
    assert_same_rows(plan_df.select("doc_id", "n_tokens", "batch_id"), expected)
    assert_same_rows(plan_df.select("slot").dropna(), [(0,), (1,), (2,)])
    assert pack_into_batches(df.filter("n_tokens IS NULL")).count() == 1


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError):
        pack_into_batches(
            spark.createDataFrame([], LENGTHS_SCHEMA), max_length=10, token_budget=9
        )
