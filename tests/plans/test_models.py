"""Test the models on held-out data or against reference implementations in pandas."""

import json
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roster_analytics.election import MALE, FEMALE
from roster_analytics.plans.lists import read_party_lists
from roster_analytics.plans.models import (
    anomalies,
    district_types,
    effects,
    gender,
    risk,
)
from roster_analytics.plans.models.evaluation import assign_split
from roster_analytics.sources.tables import read_table
from tests.support.documents import body, national_id, payload_row
from tests.support.tables import (
    assert_same_rows,
    crawl_time,
    run_reference_sql,
    read_stored_rows,
    write_tables,
)


def expected_split(key):
    return "train" if zlib.crc32(key.encode()) % 5 else "test"


def read_metrics(output_dir):
    (metrics_file,) = output_dir.glob("*/_metrics.json")
    return json.loads(metrics_file.read_text())


def test_effects_match_pandas_backfitting(spark, data_dir):
    provinces = run_reference_sql("request_provinces", data_dir).to_pandas()
    lists = (
        run_reference_sql("party_lists", data_dir).to_pandas().merge(provinces).dropna()
    )
    lists = lists.assign(share=lists.w / lists.n, party=0.0, province=0.0)
    deviation = lists.share - lists.share.mean()
    for _ in range(10):
        lists["party"] = (
            (deviation - lists.province).groupby(lists.partai).transform("mean")
        )
        lists["province"] = (
            (deviation - lists.party).groupby(lists.provinsi).transform("mean")
        )
    expected = {
        (factor, level): pytest.approx(
            (len(group), group.share.mean(), lists.share.mean() + group[factor].mean()),
            abs=1e-9,
        )
        for factor, column in (("party", "partai"), ("province", "provinsi"))
        for level, group in lists.groupby(column)
    }
    rows = effects.party_province_effects(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row[2:] for row in rows} == expected


def test_every_name_has_label_split_and_prediction(spark, awkward_dir):
    net_votes = {}
    for row in run_reference_sql("clean_candidates", awkward_dir).to_pylist():
        vote = {FEMALE: 1, MALE: -1}.get(row["jenis_kelamin"], 0)
        net_votes[row["nama"]] = net_votes.get(row["nama"], 0) + vote
    expected = [
        (
            (name, FEMALE if votes > 0 else MALE, expected_split(name))
            if votes
            else (name, None, "unknown")
        )
        for name, votes in net_votes.items()
        if name is not None
    ]
    rows = gender.infer_missing_gender(spark, awkward_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.p_woman <= 1 for row in rows)
    assert all(
        row.suggested_gender == (FEMALE if row.p_woman >= 0.5 else MALE) for row in rows
    )


def test_gender_model_accuracy_on_held_out_names(spark, sample_dir, tmp_path):
    predictions = gender.infer_missing_gender(spark, sample_dir, tmp_path)
    held_out = predictions.where("split = 'test'").toPandas()
    accuracy = (held_out.suggested_gender == held_out.known_gender).mean()
    assert len(held_out) > 1000 and accuracy > 0.9
    assert read_metrics(tmp_path)["test_accuracy"] == pytest.approx(accuracy)


def test_gender_model_fits_only_training_split_and_ignores_titles(spark):
    names = [(f"{letter}wati X", FEMALE, "train") for letter in "ABC"] + [
        ("Adi", MALE, "train")
    ]
    names += [(f"Hj. Dewati {i}", MALE, "test") for i in range(50)]
    df = spark.createDataFrame(names, "nama string, known_gender string, split string")
    held_out = gender.suggest_genders(df).where("split = 'test'")
    assert {row.suggested_gender for row in held_out.collect()} == {FEMALE}


def test_risk_model_auc_on_held_out_lists(spark, sample_dir, tmp_path):
    held_out = (
        risk.quota_risk_model(spark, sample_dir, tmp_path)
        .where("split = 'test'")
        .toPandas()
    )
    scores = held_out.risk.to_numpy()
    margins = np.subtract.outer(scores[held_out.fails], scores[~held_out.fails])
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc > 0.68
    assert read_metrics(tmp_path)["test_area_under_roc"] == pytest.approx(auc)


def test_risk_model_scores_every_list_without_test_label_leakage(spark, awkward_dir):
    lists = read_party_lists(spark, awkward_dir)
    codes = read_table(spark, awkward_dir, "district_codes")
    scored = risk.score_lists(lists, codes)
    expected = [
        (
            row["data_id"],
            row["partai"],
            not row["complies"],
            expected_split(row["data_id"]),
        )
        for row in run_reference_sql("party_lists", awkward_dir).to_pylist()
    ]
    assert {row[3] for row in expected} == {"train", "test"}
    assert_same_rows(scored.where("risk BETWEEN 0 AND 1").drop("risk"), expected)

    is_held_out = assign_split(F.col("data_id")) == "test"
    flipped = lists.withColumn("complies", F.col("complies") != is_held_out)
    assert_same_rows(
        risk.score_lists(flipped, codes).drop("fails"), scored.drop("fails")
    )


def test_district_clusters_have_low_within_cluster_variance(spark, data_dir):
    lists = run_reference_sql("party_lists", data_dir).to_pandas()
    expected = [
        (
            data_id,
            len(group),
            group.n.mean(),
            group.w.sum() / group.n.sum(),
            group.complies.mean(),
        )
        for data_id, group in lists.groupby("data_id")
    ]
    clustered = district_types.district_profile_clusters(spark, data_dir).toPandas()
    assert_same_rows(
        clustered.drop(columns="cluster_no").itertuples(index=False), expected
    )

    features = clustered[list(district_types.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(clustered.cluster_no).transform(
        "mean"
    )
    assert set(clustered.cluster_no) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.55 * (standardized**2).sum().sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_handles_fewer_distinct_profiles_than_clusters(spark, kinds):
    rows = [(str(i), 3 + i % kinds, 0.1, 0.3, 1.0) for i in range(9)]
    profiles = spark.createDataFrame(rows, ["data_id", *district_types.FEATURES])
    clustered = district_types.cluster_profiles(profiles, 5, seed=1).collect()
    assert len({(row.lists, row.cluster_no) for row in clustered}) == kinds
    assert len({row.cluster_no for row in clustered}) == kinds


def test_injected_anomalies_are_flagged_with_their_reason(spark, tmp_path):
    def make_response(code, length=60, **overrides):
        records = (
            {
                "party": f"P{i // 6}",
                "district": f"D{code}",
                "number": i % 6 + 1,
                **overrides,
            }
            for i in range(length)
        )
        return (
            national_id(code),
            crawl_time(),
            200,
            body(*(payload_row(**record) for record in records)),
        )

    normal = [
        make_response(code, 40 + code + crawl)
        for code in range(40)
        for crawl in range(3)
    ]
    # Deliberately corrupted responses, keyed by the expected anomaly reasons.
    injected = {
        "shorter_than_usual": make_response(30, 35),
        "shorter_than_usual|short_for_its_tier": make_response(20, 0),
        "short_for_its_tier|ends_early": make_response(99, 2),
        "other_district": make_response(21, district="D7"),
        "copied_list": (national_id(98), crawl_time(1), *normal[50][2:]),
        "blank_fields": make_response(22, name=""),
        "unrecognised_genders": make_response(23, gender="cek"),
        "misnumbered": make_response(24, number=4),
    }
    log = [
        (fetch_id, *fetch)
        for fetch_id, fetch in enumerate([*injected.values(), *normal])
    ]
    source_dir = write_tables(
        tmp_path, fetch_log=[*log, log[0], (-1, "x", crawl_time(), 200, "{oops")]
    )
    scores = anomalies.suspicious_responses(spark, source_dir).collect()
    assert len(scores) == len(log)
    flagged = {row.fetch_id: row.reasons for row in scores if row.suspicious}
    assert flagged == dict(enumerate(injected))


def test_normal_responses_are_rarely_flagged(spark, sample_dir):
    flags = [
        row.suspicious
        for row in anomalies.suspicious_responses(spark, sample_dir).collect()
    ]
    assert 0 < sum(flags) < 0.05 * len(flags)


def test_every_well_formed_response_is_scored(spark, awkward_dir):
    outcomes = run_reference_sql("response_outcomes", awkward_dir).to_pylist()
    expected = [
        (row["fetch_id"],) for row in outcomes if row["outcome"] in ("ok", "empty")
    ]
    scores = anomalies.suspicious_responses(spark, awkward_dir)
    assert_same_rows(scores.where("score >= 0").select("fetch_id"), expected)


def test_truncated_lists_are_detected_in_districts_without_history(
    spark, sample_dir, tmp_path
):
    outcomes = run_reference_sql("response_outcomes", sample_dir).to_pylist()
    valid = {
        row["fetch_id"]: row["data_id"] for row in outcomes if row["outcome"] == "ok"
    }
    fetch_counts = Counter(valid.values())
    truncated = [
        fetch_id for fetch_id in sorted(valid) if fetch_counts[valid[fetch_id]] == 1
    ][::7]

    # Deliberately truncate the selected lists, alternately keeping the first or second half.
    log = read_stored_rows(sample_dir, "fetch_log")
    for fetch in (fetch for fetch in log if fetch["fetch_id"] in truncated):
        rows = json.loads(fetch["body"])["data"]
        halves = rows[: len(rows) // 2], rows[len(rows) // 2 :]
        fetch["body"] = body(*halves[truncated.index(fetch["fetch_id"]) % 2])
    source_dir = write_tables(
        tmp_path, fetch_log=[tuple(fetch.values()) for fetch in log]
    )

    flags = (
        anomalies.suspicious_responses(spark, source_dir)
        .select("fetch_id", "suspicious")
        .collect()
    )
    assert len(truncated) >= 20
    assert np.mean([flag for fetch_id, flag in flags if fetch_id in truncated]) >= 0.7
    assert (
        np.mean([flag for fetch_id, flag in flags if fetch_id not in truncated]) <= 0.05
    )
