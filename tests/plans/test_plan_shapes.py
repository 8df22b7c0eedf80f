"""Test the physical plan properties that determine how the jobs scale on a large cluster."""

import re

import pytest

from roster_analytics.catalog import JOBS
from roster_analytics.plans.refresh.candidates import read_candidates
from roster_analytics.plans.refresh.report import build_report
from roster_analytics.plans.refresh.responses import get_latest_fetches, sound_responses
from roster_analytics.plans.refresh.seats import read_seats
from roster_analytics.plans.revisions.history import compact_log
from roster_analytics.sources import filesystem
from roster_analytics.sources.tables import read_for_decoding, read_table
from tests.support.tables import get_executed_plan


def find_record_scans(plan):
    return re.findall(r"FileScan parquet .*ReadSchema: (.*partai.*)", plan)


def test_cleaning_uses_no_shuffle_or_python_udf(spark, small_dir):
    for df in (read_seats(spark, small_dir), read_candidates(spark, small_dir)):
        assert not re.search("Exchange|Python|Arrow", get_executed_plan(df))


def test_report_aggregates_before_shuffle_and_prunes_name_column(spark, small_dir):
    plan = get_executed_plan(
        build_report(read_candidates(spark, small_dir), read_seats(spark, small_dir))
    )
    (shuffle_input,) = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert "partial_count" in shuffle_input
    (read_schema,) = find_record_scans(plan)
    assert "nama" not in read_schema


def test_large_log_is_decoded_once_before_any_shuffle(spark, small_dir, monkeypatch):
    monkeypatch.setattr(filesystem, "total_bytes", lambda *_: 1 << 40)
    log = read_for_decoding(spark, small_dir, "fetch_log")
    plan = get_executed_plan(get_latest_fetches(sound_responses(log)))
    downstream, upstream = plan.split("MapInArrow")
    assert "partial_max_by" in downstream and "body" not in downstream
    assert "Exchange" not in upstream and "EqualTo(http_status,200)" in upstream


def test_compaction_deduplicates_map_side_without_sorting(spark, small_dir):
    plan = get_executed_plan(compact_log(read_table(spark, small_dir, "fetch_log")))
    (shuffle_input,) = re.findall(
        r"(?s)Exchange hashpartitioning\(fetch_id(.*?)FileScan", plan
    )
    assert "Sort" not in shuffle_input and "MapInArrow" in shuffle_input


@pytest.mark.parametrize(
    "name",
    [
        "audit_sample",
        "worst_lists_per_party",
        "women_by_ballot_position",
        "women_placement_check",
        "pooled_verdict_errors",
        "party_compliance_rollup",
        "approx_distinct_coverage",
        "quota_rule_sweep",
    ],
)
def test_records_are_scanned_once_without_single_partition_or_cross_join(
    spark, small_dir, name
):
    plan = get_executed_plan(JOBS[name](spark, small_dir))
    assert len(find_record_scans(plan)) == 1
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["district_readings", "name_readings", "ballot_readings"]
)
def test_field_traces_do_not_shuffle_bodies_of_large_log(
    spark, small_dir, monkeypatch, name
):
    monkeypatch.setattr(filesystem, "total_bytes", lambda *_: 1 << 40)
    downstream, _, upstream = get_executed_plan(
        JOBS[name](spark, small_dir)
    ).rpartition("MapInArrow")
    assert "Exchange" in downstream and "body" not in downstream
    assert "Exchange" not in upstream and "body" in upstream
