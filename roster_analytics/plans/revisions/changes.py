"""Detect changes between each district's stored list and its newer response."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import WOMEN_SHARE
from roster_analytics.functions.ordering import nulls_last
from roster_analytics.functions.quota import Share, meets_quota
from roster_analytics.plans.lists import head_count_aggregates, party
from roster_analytics.plans.refresh.candidates import clean_records
from roster_analytics.plans.refresh.responses import (
    COUNTED_FIELDS,
    explode_records,
    read_fetch_log,
    get_latest_fetches,
    count_response_candidates,
    sound_responses,
)
from roster_analytics.plans.revisions.merging import (
    filter_by_collection_time,
    get_latest_collection_times,
)
from roster_analytics.sources.scratch import materialize
from roster_analytics.sources.tables import read_table


def _get_revised_responses(
    records: DataFrame, log: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each stored district's latest response, if newer, with the stored `collected_at`."""
    latest = get_latest_fetches(sound_responses(log, fields)).join(
        get_latest_collection_times(records), "data_id"
    )
    revised = latest.filter(F.col("fetched_at") > F.col("collected_at"))
    return materialize(revised, "revised-responses")


def _union_old_and_new(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    old = old.withColumn("side", F.lit("old"))
    new = new.withColumn("side", F.lit("new"))
    return old.select("side", *columns).union(new.select("side", *columns))


def compare_candidates(records: DataFrame, log: DataFrame) -> DataFrame:
    """Return candidates who were added or removed, or whose ballot number or gender changed.

    Candidates are keyed by district, party and name. Duplicates resolve to the first row when
    ordered by ballot number and gender.
    """
    candidate_key = ["data_id", "partai", "nama"]
    compare_cols = ["no_urut", "jenis_kelamin"]
    revised = _get_revised_responses(records, log, ["partai", "nama", *compare_cols])
    stored = filter_by_collection_time(records, revised)
    fetched = explode_records(revised)
    rows = clean_records(
        _union_old_and_new(stored, fetched, [*candidate_key, *compare_cols])
    )

    sort_key = nulls_last(compare_cols)
    side_aggregates = (
        F.min(F.when(F.col("side") == side, sort_key)).alias(side)
        for side in ("old", "new")
    )
    candidates = (
        rows.dropna(subset=candidate_key).groupBy(*candidate_key).agg(*side_aggregates)
    )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["jenis_kelamin"].eqNullSafe(new["jenis_kelamin"]), "gender")
        .when(~old["no_urut"].eqNullSafe(new["no_urut"]), "moved")
    )
    return candidates.filter(change_type.isNotNull()).select(
        *candidate_key,
        change_type.alias("change_type"),
        old["no_urut"].alias("old_no_urut"),
        new["no_urut"].alias("new_no_urut"),
        old["jenis_kelamin"].alias("old_jenis_kelamin"),
        new["jenis_kelamin"].alias("new_jenis_kelamin"),
    )


def _build_compliance_columns(side: str, share: Share) -> list[Column]:
    matches_side = F.col("side") == side
    candidates = F.zeroifnull(F.sum(F.when(matches_side, F.col("candidates"))))
    women = F.zeroifnull(F.sum(F.when(matches_side, F.col("women"))))
    status = (
        F.when(candidates == 0, "absent")
        .when(meets_quota(candidates, women, share), "complies")
        .otherwise("fails")
    )
    return [
        candidates.alias(f"{side}_candidates"),
        women.alias(f"{side}_women"),
        status.alias(f"{side}_verdict"),
    ]


def compare_compliance(
    records: DataFrame, log: DataFrame, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Return the party lists whose compliance status ('absent', 'complies' or 'fails') changed."""
    revised = _get_revised_responses(records, log, COUNTED_FIELDS)
    collection_counts = records.groupBy("data_id", "fetched_at", party()).agg(
        *head_count_aggregates()
    )
    stored = filter_by_collection_time(collection_counts, revised)
    fetched = count_response_candidates(revised)
    return (
        _union_old_and_new(
            stored, fetched, ["data_id", "partai", "candidates", "women"]
        )
        .groupBy("data_id", "partai")
        .agg(
            *_build_compliance_columns("old", share),
            *_build_compliance_columns("new", share),
        )
        .filter(F.col("old_verdict") != F.col("new_verdict"))
    )


def candidate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidate additions, removals, and ballot number or gender changes in newer responses."""
    records = read_table(spark, data_dir, "candidate_records")
    return compare_candidates(records, read_fetch_log(spark, data_dir))


def verdict_changes(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """List the party lists whose quota compliance status changed in newer responses."""
    records = read_table(spark, data_dir, "candidate_records")
    return compare_compliance(records, read_fetch_log(spark, data_dir), share)
