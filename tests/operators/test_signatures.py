import random
from collections import defaultdict

import pytest

from roster_analytics.operators.signatures import find_shared_signatures
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize("rows_per_shard", [4, 1000])
def test_finds_all_shared_signatures_regardless_of_shard_size(
    spark, configure, rows_per_shard
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    scopes = ["hot"] * 60 + ["cold", "cold", None, None]
    rows = [
        (scope, row_id, rng.choices(range(-80, 80), k=rng.randrange(12)))
        for row_id, scope in enumerate(scopes)
    ]
    rows.append(("cold", 99, [500, 500]))
    inverted_index = defaultdict(list)
    for scope, row_id, signatures in rows:
        for signature in signatures:
            inverted_index[scope, signature].append(row_id)
    expected = [
        (scope, row_id, signature, position, len(inverted_index[scope, signature]))
        for scope, row_id, signatures in rows
        for position, signature in enumerate(signatures)
        if set(inverted_index[scope, signature]) != {row_id}
    ]
    df = spark.createDataFrame(rows, "scope string, number int, hashes array<bigint>")
    shared = find_shared_signatures(
        df, ["scope"], "hashes", lambda hashes: hashes, rows_per_shard
    )
    assert_same_rows(shared.drop("hashes"), expected)
