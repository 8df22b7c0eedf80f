import random
from itertools import pairwise

import pytest

from roster_analytics.operators import components
from roster_analytics.sources.scratch import materialize
from tests.support import brute_force
from tests.support.tables import assert_same_rows


def expected_component_labels(scope, edges):
    component_by_node = brute_force.connected_components(
        (a, b) for a, b in edges if a != b
    )
    return [
        (scope, node, min(component)) for node, component in component_by_node.items()
    ]


@pytest.mark.parametrize("links_per_batch", ["3", "10000"])
def test_components_match_brute_force_regardless_of_batch_size(
    spark, configure, links_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch})
    rng = random.Random(1)
    graphs = {
        "random": [(rng.randrange(90), rng.randrange(90)) for _ in range(60)],
        "hub": [(node, 50) for node in range(100)],
        None: [(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (7, 7)],
    }
    rows = [(scope, *edge) for scope, edges in graphs.items() for edge in edges]
    edges_df = spark.createDataFrame(rows, "scope string, node int, other int")
    expected = [
        row
        for scope, edges in graphs.items()
        for row in expected_component_labels(scope, edges)
    ]
    assert_same_rows(components.connected_components(edges_df, ["scope"]), expected)


def test_duplicate_edges_across_tasks_label_each_node_once(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    edges_df = spark.createDataFrame([(2, 1), (2, 1), (1, 2)], "node int, other int")
    assert_same_rows(components.connected_components(edges_df), [(1, 1), (2, 1)])


def test_long_chain_converges_in_few_iterations(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    materialize_calls = []

    def materialize_spy(df, label):
        materialize_calls.append(label)
        return materialize(df, label)

    monkeypatch.setattr(components, "materialize", materialize_spy)
    chain_df = spark.createDataFrame(list(pairwise(range(200))), "node int, other int")
    assert_same_rows(
        components.connected_components(chain_df), [(node, 0) for node in range(200)]
    )
    assert len(materialize_calls) <= 10
