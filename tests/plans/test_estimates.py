"""Test the approximate aggregations and stratified sampling against exact results."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from roster_analytics.plans.analysis import estimates
from roster_analytics.plans.audits.lists import audit_sample, draw_stratified_sample
from tests.support.tables import assert_same_rows, run_reference_sql


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in run_reference_sql("clean_candidates", data_dir).to_pylist():
        groups["party", row["partai"]].append(row)
        groups["all", None].append(row)
    rows = estimates.approx_distinct_coverage(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in groups.items()]
    )
    for row in rows:
        for column, estimate in (
            ("dapil", row.districts),
            ("nama", row.candidate_names),
        ):
            exact = len({member[column] for member in groups[row[:2]]} - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def test_quantiles_are_observed_shares_within_rank_tolerance(spark, data_dir):
    shares = defaultdict(list)
    for row in run_reference_sql("party_lists", data_dir).to_pylist():
        shares[row["jenis_dapil"]].append(row["w"] / row["n"])
    rows = estimates.approx_women_share_quantiles(spark, data_dir).collect()
    expected = [
        (tier, pct, len(shares[tier]))
        for tier in shares
        for pct in estimates.PERCENTILES
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for tier, pct, list_count, share in rows:
        assert share in shares[tier]
        assert (
            sum(other < share for other in shares[tier])
            <= (pct + 1) * list_count / 100 + 1
        )
        assert (
            sum(other <= share for other in shares[tier])
            >= (pct - 1) * list_count / 100 - 1
        )


def test_sample_covers_every_stratum_with_correct_weights(spark, data_dir):
    strata = defaultdict(set)
    sampled = defaultdict(list)
    for row in run_reference_sql("party_lists", data_dir).to_pylist():
        strata[row["partai"], row["complies"]].add(row["data_id"])
    for row in audit_sample(spark, data_dir).collect():
        sampled[row[:2]].append(row)
    assert sampled.keys() == strata.keys()
    for key, members in strata.items():
        sample_size = min(20, len(members))
        assert sorted(row.draw_no for row in sampled[key]) == list(
            range(1, sample_size + 1)
        )
        assert len({row.data_id for row in sampled[key]} & members) == sample_size
        assert {row[-2:] for row in sampled[key]} == {
            (len(members), len(members) / sample_size)
        }


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    lists = spark.range(10_000).select(
        (F.col("id") % 10).cast("string").alias("data_id"),
        F.floor(F.col("id") / 10).cast("string").alias("partai"),
        F.lit(True).alias("complies"),
    )
    sample = draw_stratified_sample(lists, 2, seed=1).collect()
    assert_same_rows(draw_stratified_sample(lists.repartition(3), 2, seed=1), sample)
    assert set(draw_stratified_sample(lists, 2, seed=2).collect()) != set(sample)
    sample_counts = Counter(row.data_id for row in sample)
    assert len(sample_counts) == 10 and all(
        150 < count < 250 for count in sample_counts.values()
    )
