"""Test the matching jobs against brute-force pairwise comparison."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roster_analytics.plans.matching import names, spellings
from tests.support import brute_force
from tests.support.tables import assert_same_rows, to_multiset, run_reference_sql


def count_names_by_province(source_dir):
    provinces = dict(
        to_multiset(run_reference_sql("request_provinces", source_dir)).keys()
    )
    counts = defaultdict(Counter)
    for record in run_reference_sql("named_records", source_dir).to_pylist():
        if (province := provinces.get(record["data_id"])) is not None:
            counts[province][record["name_key"]] += 1
    return counts


def cluster_by_single_edit(texts):
    char_sets = {text: set(text) for text in texts}
    return brute_force.connected_components(
        (a, b)
        for a, b in combinations(char_sets, 2)
        if abs(len(a) - len(b)) <= 1
        and len(char_sets[a] - char_sets[b]) <= 1
        and brute_force.edits(a, b, 1) == 1
    )


@pytest.fixture(params=["small_dir", "awkward_dir"])
def few_names_dir(request):
    return request.getfixturevalue(request.param)


def test_identity_clusters(spark, few_names_dir):
    expected = [
        (
            province,
            key,
            min(cluster),
            len(cluster),
            sum(counts[member] for member in cluster),
        )
        for province, counts in count_names_by_province(few_names_dir).items()
        for key, cluster in cluster_by_single_edit(
            key for key in counts if len(key) >= 12
        ).items()
    ]
    assert expected
    assert_same_rows(names.candidate_identity_clusters(spark, few_names_dir), expected)


def test_similar_names(spark, few_names_dir):
    true_pairs = []
    for province, counts in count_names_by_province(few_names_dir).items():
        ngrams = {key: brute_force.trigram_set(key) for key in sorted(counts)}
        for a, b in combinations(ngrams, 2):
            if (common := len(ngrams[a] & ngrams[b])) and 10 * common >= 7 * len(
                ngrams[a] | ngrams[b]
            ):
                true_pairs.append((province, a, b, common / len(ngrams[a] | ngrams[b])))
    found_pairs = to_multiset(names.similar_candidate_names(spark, few_names_dir))
    assert found_pairs and found_pairs <= to_multiset(true_pairs)
    assert len(true_pairs) - len(found_pairs) <= math.ceil(0.05 * len(true_pairs))


def test_party_aliases(spark, data_dir):
    counts = Counter(
        run_reference_sql("clean_candidates", data_dir)["partai"]
        .drop_null()
        .to_pylist()
    )
    clusters = cluster_by_single_edit(counts)
    expected = []
    for party, record_count in counts.items():
        cluster = clusters.get(party, {party})
        canonical_name = min(
            cluster, key=lambda spelling: (-counts[spelling], spelling)
        )
        expected.append((party, record_count, canonical_name, len(cluster)))
    assert clusters
    assert_same_rows(spellings.party_alias_clusters(spark, data_dir), expected)


def test_district_repairs(spark, data_dir):
    seat_keys = {
        row[:2]
        for row in to_multiset(run_reference_sql("district_seats", data_dir))
        if row[1] is not None
    }
    expected = []
    for problem, tier, name, _ in to_multiset(
        run_reference_sql("unmatched_districts", data_dir)
    ):
        if problem == "no_seats" and name is not None:
            normalized_name = re.sub(r"^(KAB\. |KAB |KOTA )", "", name.upper())
            matches = sorted(
                (distance, match_name)
                for match_tier, match_name in seat_keys
                if match_tier == tier
                and match_name.split(" ")[-1] == normalized_name.split(" ")[-1]
                and (distance := brute_force.edits(normalized_name, match_name, 2)) <= 2
            )
            distance, match_name = matches[0] if matches else (None, None)
            expected.append((tier, name, match_name, distance, len(matches)))
    assert any(row[2] for row in expected)
    assert_same_rows(spellings.district_name_repair(spark, data_dir), expected)


@pytest.mark.parametrize("one_in", [5000, 300])
def test_frequent_name_estimates_are_within_error_bounds(spark, data_dir, one_in):
    counts = dict(to_multiset(run_reference_sql("name_key_counts", data_dir)).keys())
    total = sum(counts.values())
    rows = names.frequent_candidate_names(spark, data_dir, one_in=one_in).collect()
    frequent = {key for key, count in counts.items() if count * one_in >= total}
    assert frequent and frequent <= {row.name_key for row in rows}
    for key, estimate, total_records in rows:
        assert total_records == total
        assert 0 <= estimate - counts[key] <= total / one_in / 5


def test_name_at_frequency_threshold_is_retained_across_sketch_merges(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_id = F.col("id")
    name = F.when(row_id % 100 == 1, "TEPAT").when(row_id % 3 == 0, "UMUM")
    name = F.coalesce(name, F.concat(F.lit("N"), row_id.cast("string")))
    records = spark.range(0, 200_000, numPartitions=5).select(name.alias("nama"))
    estimates = dict(
        names.find_frequent_names(records, 100).drop("total_records").collect()
    )
    assert estimates.keys() == {"TEPAT", "UMUM"}
    assert 2000 <= estimates["TEPAT"] <= 2400
