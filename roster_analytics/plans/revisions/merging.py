"""Incrementally update the stored candidates, seats and report.

The stored tables are `KeyedTable`s in the output folder. The first run initialises them from the
data folder; every run then upserts only the changed keys in a single step.
"""

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from roster_analytics.election import SHEET_FOOTER, WOMEN_SHARE
from roster_analytics.functions.quota import Share
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.plans.refresh.candidates import clean_records
from roster_analytics.plans.refresh.chain import seats_from_documents
from roster_analytics.plans.refresh.report import (
    GROUP_KEY,
    build_count_aggregates,
    compute_group_metrics,
    normalise_district_join_key,
)
from roster_analytics.plans.refresh.responses import (
    FIELD_NAMES,
    filter_successful_fetches,
    explode_records,
    get_latest_fetches,
    sound_responses,
)
from roster_analytics.plans.refresh.seats import SEAT_KEY, SEAT_SOURCES, read_seats
from roster_analytics.sources import filesystem
from roster_analytics.sources.keyed_table import KeyedTable
from roster_analytics.sources.publishing import pin_settings, run_key
from roster_analytics.sources.scratch import materialize, resolve_output_folder
from roster_analytics.sources.tables import (
    SCHEMAS,
    read_table,
    ensure_parallelism,
    table_path,
)


def get_latest_collection_times(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest collection time, `collected_at`, and any `aggregates` per `data_id`."""
    return records.groupBy("data_id").agg(
        F.max("fetched_at").alias("collected_at"), *aggregates
    )


def filter_by_collection_time(
    records: DataFrame, collection_times: DataFrame
) -> DataFrame:
    """Keep the records fetched at the `collected_at` listed for their id in `collection_times`."""
    join_keys = collection_times.select(
        "data_id", F.col("collected_at").alias("fetched_at")
    )
    return null_safe_join(records, join_keys, join_keys.columns, "left_semi")


def deduplicate_latest_records(
    records: DataFrame, skew_threshold: int = 4_000, records_per_task: int = 250_000
) -> DataFrame:
    """Clean and deduplicate each district's latest collection, counting occurrences in `copies`.

    Rows are shuffled once by district, with one task per `records_per_task` records. A skewed
    district (more than `skew_threshold` rows) could overload its task, so its latest rows are
    instead filtered and pre-aggregated map-side, and the final aggregation runs across all tasks.
    """
    districts = get_latest_collection_times(records, F.count("*").alias("records"))
    districts = districts.observe(
        observation := Observation(), F.sum("records").alias("records")
    )
    skewed_districts = materialize(
        districts.filter(F.col("records") > skew_threshold), "crowded-districts"
    )
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil((observation.get["records"] or 0) / records_per_task)
    )

    rows = clean_records(records).select("data_id", *FIELD_NAMES, "fetched_at")
    non_skewed_rows = null_safe_join(
        rows, skewed_districts.select("data_id"), ["data_id"], "left_anti"
    )
    skewed_counts = (
        filter_by_collection_time(rows, skewed_districts)
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("copies"))
    )
    return _deduplicate_latest_by_sorting(
        non_skewed_rows.repartition(num_partitions, "data_id")
    ).unionByName(skewed_counts)


def _deduplicate_latest_by_sorting(rows: DataFrame) -> DataFrame:
    """Deduplicate each district's latest collection.

    A single sort both puts the latest collection first and makes duplicate rows adjacent.
    """
    running_window = Window.partitionBy("data_id").orderBy(
        F.desc("fetched_at"), *FIELD_NAMES
    )
    duplicates_window = running_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    is_latest = F.col("fetched_at").eqNullSafe(F.max("fetched_at").over(running_window))
    is_last_occurrence = F.row_number().over(running_window) == F.count("*").over(
        running_window
    )
    occurrence_count = F.count("*").over(duplicates_window)
    flagged = rows.withColumns(
        {"copies": occurrence_count, "is_kept": is_latest & is_last_occurrence}
    )
    return flagged.filter("is_kept").drop("is_kept")


def find_unmerged_responses(
    stored: DataFrame, data_dir: str, keep: Sequence[str] = FIELD_NAMES
) -> DataFrame:
    """Return each district's latest valid response if it is newer than all of its stored rows.

    Newer fetches are identified without reading the body column. Only their bodies are then
    decoded, and only the files that contain them are read to do so.
    """
    spark = stored.sparkSession
    file_path = F.col("_metadata.file_path")
    fetches = filter_successful_fetches(
        read_table(spark, data_dir, "fetch_log")
    ).withColumn("file", file_path)
    is_newer = F.isnull("collected_at") | (F.col("fetched_at") > F.col("collected_at"))
    new_fetches = null_safe_join(
        fetches, get_latest_collection_times(stored), ["data_id"], "left"
    ).filter(is_newer)
    new_fetches = new_fetches.observe(
        observation := Observation(), F.collect_set("file").alias("files")
    )
    new_fetches = materialize(new_fetches.select("fetch_id"), "later-fetches")

    log = spark.read.schema(SCHEMAS["fetch_log"]).parquet(
        *map(unquote, observation.get["files"])
    )
    log = ensure_parallelism(log, table_path(data_dir, "fetch_log"))
    return get_latest_fetches(
        sound_responses(log.join(new_fetches, "fetch_id", "left_semi"), keep)
    )


def merge_responses(records: KeyedTable, data_dir: str) -> None:
    """Replace each district's stored records with those of a newer, non-empty logged response."""
    records.replace(explode_records(find_unmerged_responses(records.read(), data_dir)))


def merge_seats(seats: KeyedTable, updates: DataFrame) -> DataFrame:
    """Upsert the `updates` that have a district name; return all rows with their `merge_result`."""
    existing = seats.read()
    incoming = updates.dropna(subset="dapil").distinct()
    seats.replace(incoming)

    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    presence_flags = combined.groupBy(*SEAT_KEY, "jumlah_kursi").agg(
        F.bool_or(~F.col("is_new")).alias("was_stored"),
        F.bool_or("is_new").alias("came_in"),
    )
    merge_result = (
        F.when(~F.bool_or("came_in"), "kept")
        .when(~F.bool_or("was_stored"), "inserted")
        .when(F.bool_and(F.col("was_stored") & F.col("came_in")), "unchanged")
        .otherwise("updated")
    )
    results = presence_flags.groupBy(*SEAT_KEY).agg(merge_result.alias("merge_result"))
    return null_safe_join(seats.read(), results, SEAT_KEY)


def aggregate_counts_by_request(records: DataFrame) -> DataFrame:
    """Compute candidate counts and the latest collection time per request id and report group."""
    return (
        normalise_district_join_key(clean_records(records))
        .groupBy("data_id", *GROUP_KEY)
        .agg(*build_count_aggregates(), F.max("fetched_at").alias("fetched_at"))
    )


def build_report_from_counts(
    counts: DataFrame, seats: DataFrame, share: Share
) -> DataFrame:
    """Build the report rows for the groups in `counts`."""
    sums = (F.sum(name).alias(name) for name in ("candidates", "women", "men"))
    return compute_group_metrics(counts.groupBy(*GROUP_KEY).agg(*sums), seats, share)


def refresh_report(
    report: KeyedTable,
    counts: KeyedTable,
    seats: DataFrame,
    data_dir: str,
    share: Share,
) -> None:
    """Recompute the districts in which newer responses add or remove candidates.

    The `counts` table is the high-water mark for new responses, so it is written last. Affected
    districts are checkpointed first, under that table's version. A run after a failure therefore
    also recomputes whatever the failed run wrote, even if newer responses have since moved those
    candidates to other districts.
    """
    stored = counts.read()
    fields = ("partai", "dapil", "no_urut", "jenis_kelamin")
    responses = find_unmerged_responses(stored, data_dir, fields)
    incoming = materialize(
        aggregate_counts_by_request(explode_records(responses)), "incoming-tallies"
    )
    if incoming.isEmpty():
        return

    replaced_ids = incoming.select("data_id").distinct()
    replaced_counts = null_safe_join(stored, replaced_ids, ["data_id"], "left_semi")
    retained_counts = null_safe_join(stored, replaced_ids, ["data_id"], "left_anti")
    checkpoint_path = filesystem.join(
        report.folder, "touched", f"{counts.version():09d}"
    )
    districts = replaced_counts.unionByName(incoming).select(*SEAT_KEY).distinct()
    districts.write.mode("append").parquet(checkpoint_path)
    affected_districts = stored.sparkSession.read.schema(districts.schema).parquet(
        checkpoint_path
    )
    affected_counts = null_safe_join(
        retained_counts, affected_districts, SEAT_KEY, "left_semi"
    ).unionByName(incoming)

    report.replace(
        build_report_from_counts(affected_counts, seats, share),
        cleared_keys=affected_districts,
    )
    counts.replace(incoming)


def _get_or_create_table(
    folder: str, name: str, initial_rows: DataFrame, keys: list[str]
) -> KeyedTable:
    path = filesystem.join(folder, "stored", name)
    table = KeyedTable(initial_rows.sparkSession, path, keys, initial_rows.schema)
    table.create_if_absent(initial_rows)
    return table


def dedupe_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's latest collection, deduplicated to avoid double counting."""
    return deduplicate_latest_records(read_table(spark, data_dir, "candidate_records"))


def upsert_candidate_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newer responses into the stored candidate records, replacing whole districts."""
    initial_rows = read_table(spark, data_dir, "candidate_records")
    records = _get_or_create_table(
        resolve_output_folder(spark, output_dir), "records", initial_rows, ["data_id"]
    )
    merge_responses(records, data_dir)
    return records.read()


def upsert_district_seats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    footer: str = SHEET_FOOTER,
) -> DataFrame:
    """Upsert revised seat documents into the stored seat table and flag the changes."""
    folder = resolve_output_folder(spark, output_dir)
    seats = _get_or_create_table(
        folder, "seats", read_seats(spark, data_dir, footer), SEAT_KEY
    )
    revision_dir = filesystem.join(folder, "seat_revision")
    return merge_seats(
        seats, seats_from_documents(spark, data_dir, revision_dir, footer=footer)
    )


def incremental_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: Share = WOMEN_SHARE,
) -> DataFrame:
    """Update the stored report from new responses, recomputing only the affected districts.

    Changing the seat data or `share` would affect every row, so it requires a new output folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    seats = read_seats(spark, data_dir)
    seats_fingerprint = run_key(
        spark, [table_path(data_dir, name) for name in SEAT_SOURCES]
    )
    pin_settings(
        spark,
        filesystem.join(folder, "stored", "report"),
        share=share,
        seats=seats_fingerprint,
    )

    initial_counts = aggregate_counts_by_request(
        read_table(spark, data_dir, "candidate_records")
    )
    counts = _get_or_create_table(folder, "report_tallies", initial_counts, ["data_id"])
    initial_report = build_report_from_counts(counts.read(), seats, share)
    report = _get_or_create_table(folder, "report", initial_report, SEAT_KEY)
    refresh_report(report, counts, seats, data_dir, share)
    return report.read()
