from collections import defaultdict
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roster_analytics.election import NATIONAL, FEMALE
from roster_analytics.operators.runs import merge_adjoining
from roster_analytics.plans.revisions import merging
from roster_analytics.plans.revisions.history import compact_fetch_log, slot_history
from roster_analytics.sources.keyed_table import KeyedTable
from roster_analytics.sources.tables import read_table
from tests.support.decoded import write_as_row_tables
from tests.support.documents import body, national_id, payload_row, seat_page
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    crawl_time,
    to_multiset,
    run_reference_sql,
    get_executed_plan,
    read_stored_rows,
    write_tables,
)


@pytest.fixture
def revised(tmp_path):
    """Districts 1 and 2 share a name. 1 moves away, 3 has no newer answer and 4 an empty one."""
    names = {1: "KAB X", 2: "KOTA X", 3: "Y", 4: "Z", 5: None}
    return write_tables(
        tmp_path / "source",
        candidate_records=[
            (national_id(code), "A", name, 1, "Stored", "LAKI-LAKI", crawl_time(1))
            for code, name in names.items()
        ],
        fetch_log=[
            (1, national_id(1), crawl_time(2), 200, body(payload_row(district="NEW"))),
            (2, national_id(3), crawl_time(1), 200, body(payload_row(district="Y"))),
            (3, national_id(4), crawl_time(2), 200, body()),
            (4, national_id(5), crawl_time(2), 200, body(payload_row(district="NEW"))),
        ],
    )


@pytest.mark.parametrize(
    "job", [merging.upsert_candidate_lists, merging.incremental_report_refresh]
)
def test_merging_again_adds_only_what_is_new(spark, revised, tmp_path, job):
    job(spark, revised, tmp_path)
    assert_same_rows(
        job(spark, revised, tmp_path), run_reference_sql(job.__name__, revised)
    )
    moved_back = body(payload_row("B", "X"))
    append_rows(
        revised, "fetch_log", [(5, national_id(1), crawl_time(3), 200, moved_back)]
    )
    assert_same_rows(
        job(spark, revised, tmp_path), run_reference_sql(job.__name__, revised)
    )


def test_a_refresh_rewrites_only_touched_districts_under_the_same_rules(
    spark, revised, tmp_path
):
    report = merging.incremental_report_refresh(spark, revised, tmp_path)
    assert_same_rows(
        report.select("dapil", "jumlah_calon"), [("NEW", 2), *zip("XYZ", [1, 1, 1])]
    )
    change = pq.read_table(tmp_path / "stored" / "report" / "000000002-change")
    assert set(change["dapil"].to_pylist()) == {"NEW", "X", None}

    with pytest.raises(ValueError, match="new output folder"):
        merging.incremental_report_refresh(spark, revised, tmp_path, share="0.4")
    append_rows(revised, "national_seats", [("Y", "3")])
    with pytest.raises(ValueError, match="new output folder"):
        merging.incremental_report_refresh(spark, revised, tmp_path)


@pytest.mark.parametrize("table", ["report", "report_tallies"])
def test_a_stopped_refresh_can_be_run_again(
    spark, revised, tmp_path, monkeypatch, table
):
    replace = KeyedTable.replace

    def stop_before(stored, *arguments, **options):
        if stored.folder.endswith(table):
            raise InterruptedError
        replace(stored, *arguments, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", stop_before)
        merging.incremental_report_refresh(spark, revised, tmp_path)
    report = merging.incremental_report_refresh(spark, revised, tmp_path)
    assert_same_rows(report, run_reference_sql("incremental_report_refresh", revised))


@pytest.mark.parametrize("writes_before_the_stop", [0, 1, 2])
def test_the_log_may_grow_between_a_stop_and_the_restart(
    spark, tmp_path, monkeypatch, writes_before_the_stop
):
    def fetch(number, district):
        return (
            number,
            national_id(1),
            crawl_time(number),
            200,
            body(payload_row(district=district)),
        )

    stored = [(national_id(1), "A", "OLD", 1, "Calon", "PEREMPUAN", crawl_time())]
    source = write_tables(tmp_path / "source", candidate_records=stored)
    append_rows(source, "fetch_log", [fetch(1, "TYPO")])
    allowed = iter([KeyedTable.replace] * writes_before_the_stop)

    with monkeypatch.context() as patch, suppress(StopIteration):
        patch.setattr(
            KeyedTable, "replace", lambda *rows, **keys: next(allowed)(*rows, **keys)
        )
        merging.incremental_report_refresh(spark, source, tmp_path)
    append_rows(source, "fetch_log", [fetch(2, "OLD")])
    report = merging.incremental_report_refresh(spark, source, tmp_path)
    assert_same_rows(report.select("dapil", "jumlah_calon"), [("OLD", 1)])


@pytest.mark.parametrize(
    "job", [merging.upsert_candidate_lists, merging.incremental_report_refresh]
)
def test_a_repeated_merge_decodes_and_writes_nothing_old(
    spark, tmp_path, monkeypatch, job
):
    def fetch(number, code, day):
        return (
            number,
            national_id(code),
            crawl_time(day),
            200,
            body(payload_row(f"P{number}")),
        )

    def decode(log, keep, original=merging.sound_responses):
        opened = sum("fetch_log" in file for file in log.inputFiles())
        decoded.append((sorted(row.fetch_id for row in log.collect()), opened))
        return original(log, keep)

    decoded, output = [], tmp_path / "output"
    monkeypatch.setattr(merging, "sound_responses", decode)
    source = write_tables(
        tmp_path / "the source", fetch_log=[fetch(1, 1, 5), fetch(2, 2, 5)]
    )
    job(spark, source, output)
    files = sorted(output.rglob("*"))
    job(spark, source, output)
    assert sorted(output.rglob("*")) == files

    append_rows(source, "fetch_log", [fetch(3, 1, 4), fetch(4, 2, 6), fetch(5, 3, 1)])
    assert_same_rows(
        job(spark, source, output).select("partai"), [("P1",), ("P4",), ("P5",)]
    )
    assert decoded == [([1, 2], 1), ([], 0), ([4, 5], 1)]


def test_merged_seats_match_brute_force(spark, data_dir, tmp_path):
    stored = list(to_multiset(run_reference_sql("district_seats", data_dir)).elements())
    documents = to_multiset(
        run_reference_sql("district_seats", write_as_row_tables(data_dir, tmp_path))
    )
    old, new = defaultdict(set), defaultdict(set)
    for side, rows in (
        (old, stored),
        (new, [row for row in documents if row[1] is not None]),
    ):
        for tier, district, seats in rows:
            side[tier, district].add(seats)

    expected = [(*row, "kept") for row in stored if row[:2] not in new]
    for key, counts in new.items():
        result = (
            "inserted"
            if key not in old
            else "unchanged" if old[key] == counts else "updated"
        )
        expected += [(*key, seats, result) for seats in counts]
    assert_same_rows(merging.upsert_district_seats(spark, data_dir), expected)


def test_merging_seats_again_changes_nothing(spark, tmp_path):
    page = seat_page(["DAPIL", "JUMLAH KURSI"], "A3", "A3", "B4", "D6")
    source = write_tables(
        tmp_path / "source",
        national_seats=["A3", "A3", "B4", "B5", "C5", "C5"],
        seat_pages=[(1, "national", "n", page)],
    )
    seats = [
        (NATIONAL, district, count) for district, count in zip("ABCCD", [3, 4, 5, 5, 6])
    ]
    for results in (
        ["unchanged", "updated", "kept", "kept", "inserted"],
        ["unchanged", "unchanged", "kept", "kept", "unchanged"],
    ):
        expected = [(*row, result) for row, result in zip(seats, results)]
        assert_same_rows(
            merging.upsert_district_seats(spark, source, tmp_path), expected
        )


@pytest.mark.parametrize("versions_per_block", [1, 3])
def test_tenures_are_joined_across_blocks(spark, awkward_dir, versions_per_block):
    history = slot_history(
        read_table(spark, awkward_dir, "fetch_log"), versions_per_block
    )
    assert_same_rows(history, run_reference_sql("ballot_slot_history", awkward_dir))


@pytest.mark.parametrize("districts", [100, 400])
def test_a_longer_log_gives_no_task_more_tenures_to_merge(
    spark, tmp_path, monkeypatch, districts
):
    loads = []

    def measured_merge(spans, *arguments):
        loads.append(max(to_multiset(spans.select(F.spark_partition_id())).values()))
        return merge_adjoining(spans, *arguments)

    monkeypatch.setattr(f"{slot_history.__module__}.merge_adjoining", measured_merge)
    codes, numbers = range(districts), range(1, 6)
    answer = body(*(payload_row(number=number) for number in numbers))
    fetches = [(code, national_id(code), crawl_time(1), 200, answer) for code in codes]
    log = read_table(spark, write_tables(tmp_path, fetch_log=fetches), "fetch_log")

    expected = [
        (national_id(code), "A", number, code, "Calon", FEMALE, crawl_time(1), None, 1)
        for code in codes
        for number in numbers
    ]
    assert_same_rows(slot_history(log, records_per_task=50), expected)
    within_blocks, across_blocks = loads
    assert within_blocks <= 150 and across_blocks <= 150


def test_the_compacted_archive_keeps_each_versions_whole_body(
    spark, small_dir, tmp_path
):
    versions = compact_fetch_log(spark, small_dir, tmp_path)
    bodies = {
        fetch["fetch_id"]: fetch["body"]
        for fetch in read_stored_rows(small_dir, "fetch_log")
    }
    archive = read_stored_rows(tmp_path, "response_archive")
    assert len(archive) == versions.count() < len(bodies)
    assert all(
        version["body"] == bodies[version["first_fetch_id"]] for version in archive
    )


@pytest.mark.parametrize("crowded_above", [0, 3, 100])
def test_deduplication_treats_nulls_and_repeats_alike_in_districts_of_any_size(
    spark, tmp_path, crowded_above
):
    ani = ("A", "X", 1, "Ani", FEMALE)
    dewi = ("A", "X", 1, "Dewi", FEMALE)
    nulls = (None,) * 5
    blanks = ("", "", None, "", "")
    rows = [
        ("big", *ani, crawl_time(2)),
        ("big", "a", *ani[1:], crawl_time(2)),
        ("big", *dewi, crawl_time(2)),
        ("big", *ani, crawl_time(1)),
        ("big", *ani, None),
        ("big", *blanks, crawl_time(2)),
        *[("big", *nulls, crawl_time(2))] * 3,
        *[("undated", *ani, None)] * 2,
        (None, *ani, crawl_time(1)),
        (None, *dewi, crawl_time(3)),
    ]
    folder = write_tables(tmp_path, files=2, candidate_records=rows)
    records = read_table(spark, folder, "candidate_records")
    expected = [
        ("big", *ani, crawl_time(2), 2),
        ("big", *dewi, crawl_time(2), 1),
        ("big", *blanks, crawl_time(2), 1),
        ("big", *nulls, crawl_time(2), 3),
        ("undated", *ani, None, 2),
        (None, *dewi, crawl_time(3), 1),
    ]
    assert_same_rows(
        merging.deduplicate_latest_records(records, crowded_above), expected
    )


def test_deduplication_shuffles_records_once_to_tasks_of_a_set_size(spark, small_dir):
    plan = get_executed_plan(merging.dedupe_candidates(spark, small_dir))
    assert plan.count("Exchange") == 1 and "Join" not in plan

    records = read_table(spark, small_dir, "candidate_records")
    tasks = spark.sparkContext.defaultParallelism + 3
    plan = get_executed_plan(
        merging.deduplicate_latest_records(records.limit(2 * tasks), records_per_task=2)
    )
    assert f", {tasks}), REPARTITION_BY_NUM" in plan


def test_a_crowded_district_is_deduplicated_by_many_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        ("hot", "A", "X", number, "Ani", FEMALE, crawl_time())
        for number in range(5_000)
    ]
    kept = merging.dedupe_candidates(
        spark, write_tables(tmp_path, candidate_records=rows)
    )
    per_task = to_multiset(kept.select(F.spark_partition_id()))
    assert per_task.total() == 5_000 and max(per_task.values()) < 1_000
