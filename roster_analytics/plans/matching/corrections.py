"""Quota compliance after correcting the data quality issues found by the audits.

The published report uses the collected rows as is. This module deduplicates districts collected
twice, maps misspelled parties and districts to their canonical spelling, normalises abbreviated
genders, and keeps districts that share a name separate. Some corrections are heuristic, so the
result is a cross-check on the report rather than a replacement for it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import WOMEN_SHARE
from roster_analytics.functions.candidates import normalize_gender
from roster_analytics.functions.districts import build_request_id, tier_of_request
from roster_analytics.functions.numbers import safe_divide
from roster_analytics.functions.quota import Share, meets_quota
from roster_analytics.operators.concurrency import run_concurrently
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.plans.lists import head_count_aggregates
from roster_analytics.plans.matching.spellings import cluster_parties, suggest_districts
from roster_analytics.plans.refresh.report import normalise_district_join_key
from roster_analytics.plans.refresh.seats import (
    SEAT_KEY,
    build_seat_table,
    get_unambiguous_seats,
    read_seat_cells,
)
from roster_analytics.plans.revisions.merging import deduplicate_latest_records
from roster_analytics.sources.scratch import materialize
from roster_analytics.sources.tables import read_table


def _resolve_districts(partial_counts: DataFrame, seat_cells: DataFrame) -> DataFrame:
    """Return the most frequent district name, corrected, and the seat count for each `data_id`.

    A name is corrected only if it has exactly one fuzzy match in the seat table. Seats are looked
    up by district code where the sheet has one, falling back to the corrected name.
    """
    spellings = partial_counts.dropna(subset="dapil").groupBy("data_id", *SEAT_KEY)
    spellings = spellings.agg(F.sum("candidates").alias("votes"))
    most_frequent = F.min_by("dapil", F.struct(-F.col("votes"), "dapil")).alias("dapil")
    districts = spellings.groupBy("data_id", "jenis_dapil").agg(most_frequent)

    corrections = suggest_districts(districts, build_seat_table(seat_cells)).filter(
        F.col("option_count") == 1
    )
    corrected = null_safe_join(
        normalise_district_join_key(districts), corrections, SEAT_KEY, "left"
    )
    corrected = corrected.withColumn("dapil", F.coalesce("suggested_dapil", "dapil"))

    coded_cells = seat_cells.dropna(subset="kode_dapil")
    coded_cells = coded_cells.withColumn(
        "data_id", build_request_id(F.col("jenis_dapil"), F.col("kode_dapil"))
    )
    seats_by_code = get_unambiguous_seats(coded_cells, ["data_id"]).withColumnRenamed(
        "jumlah_kursi", "by_code"
    )
    return (
        null_safe_join(
            corrected, get_unambiguous_seats(seat_cells, SEAT_KEY), SEAT_KEY, "left"
        )
        .join(seats_by_code, "data_id", "left")
        .select(
            "data_id",
            "dapil",
            F.coalesce("by_code", "jumlah_kursi").alias("jumlah_kursi"),
        )
    )


def correct_lists(
    records: DataFrame, seat_cells: DataFrame, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Compute counts, compliance, seats and fill rate per request id and corrected party."""
    partial_counts = (
        deduplicate_latest_records(records)
        .withColumn("jenis_kelamin", normalize_gender(F.col("jenis_kelamin")))
        .withColumn("jenis_dapil", tier_of_request(F.col("data_id")))
        .groupBy("data_id", "partai", *SEAT_KEY)
        .agg(*head_count_aggregates())
    )
    partial_counts = materialize(partial_counts, "list-pieces")
    parties, districts = run_concurrently(
        records.sparkSession,
        lambda: cluster_parties(partial_counts),
        lambda: _resolve_districts(
            partial_counts, materialize(seat_cells, "seat-cells")
        ),
    )

    candidates = F.col("candidates")
    women = F.col("women")
    lists = (
        null_safe_join(partial_counts, parties, ["partai"], "left")
        .groupBy("data_id", F.col("canonical_partai").alias("partai"), "jenis_dapil")
        .agg(F.sum(candidates).alias("candidates"), F.sum(women).alias("women"))
        .filter(candidates > 0)
        .withColumn("complies", meets_quota(candidates, women, share))
    )
    lists_with_seats = null_safe_join(lists, districts, ["data_id"], "left")
    return lists_with_seats.withColumn(
        "persentase_calon", safe_divide(candidates, "jumlah_kursi")
    )


def corrected_verdicts(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Compute compliance after deduplicating and correcting parties, districts and genders."""
    records = read_table(spark, data_dir, "candidate_records")
    return correct_lists(records, read_seat_cells(spark, data_dir), share)
