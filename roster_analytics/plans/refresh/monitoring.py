"""Post-run monitoring: table profiles, previews and the coverage warning."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.ordering import nulls_last
from roster_analytics.plans.refresh.candidates import read_candidates
from roster_analytics.plans.refresh.districts import (
    get_expected_requests,
    build_district_urls,
)
from roster_analytics.plans.refresh.report import build_report
from roster_analytics.plans.refresh.seats import SEAT_SOURCES, read_seats
from roster_analytics.sources.publishing import PREVIEW_ROWS, Publisher
from roster_analytics.sources.tables import read_table

logger = logging.getLogger(__name__)

COVERAGE = "coverage"

_ROW_TABLES = ("district_codes", *SEAT_SOURCES, "candidate_records")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's position, type, row count and null count in a single pass."""
    row_count = F.count("*")
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            row_count.alias("row_count"),
            (row_count - F.count(f"`{name}`")).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def profile_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Union the column profiles of several tables, with each table's name in `stage`."""
    profiles = (
        profile_columns(df).select(F.lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def get_top_rows(df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `limit` rows in ascending order, nulls last, with a 1-based `row_no`.

    Sorting by every column makes the result deterministic. Each task emits at most `limit` rows.
    """
    top_rows = df.orderBy(*map(F.asc_nulls_last, df.columns)).limit(limit)
    ordered = top_rows.agg(
        F.sort_array(F.collect_list(nulls_last(df.columns))).alias("rows")
    )
    numbered = ordered.select(F.posexplode("rows")).select("pos", "col.*")
    return numbered.select((F.col("pos") + 1).alias("row_no"), *df.columns)


def compute_coverage_metrics(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row counting distinct district names `seen`, requests `expected` and their `diff`.

    Districts that share a name count once, so a negative difference doesn't always mean missing
    data; use `coverage_by_request` for exact coverage.
    """
    names = (
        records.select("dapil").dropna().distinct().select(F.lit(True).alias("is_name"))
    )
    combined = names.union(requests.select(F.lit(False)))
    seen = F.count_if("is_name")
    expected = F.count_if(~F.col("is_name"))
    return combined.agg(
        seen.alias("seen"), expected.alias("expected"), (seen - expected).alias("diff")
    )


def log_coverage_warning(metrics: DataFrame) -> None:
    """Log the coverage metrics as a warning. A mismatch never fails the run."""
    logger.warning(
        "district names seen: %d, requests expected: %d, diff: %d", *metrics.first()
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, columns, types and null counts of each derived table."""
    district_codes = read_table(spark, data_dir, "district_codes")
    seats = read_seats(spark, data_dir)
    candidates = read_candidates(spark, data_dir)
    return profile_stages(
        {
            "district_routes": build_district_urls(district_codes),
            "request_ids": get_expected_requests(district_codes),
            "district_seats": seats,
            "clean_candidates": candidates,
            "representation_report": build_report(candidates, seats),
        }
    )


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, columns, types and null counts of each input table."""
    names = [*_ROW_TABLES, "workbooks", "seat_pages", "fetch_log"]
    return profile_stages({name: read_table(spark, data_dir, name) for name in names})


def preview_inputs(
    spark: SparkSession, data_dir: str, *, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic preview of each decoded input table, with rows as JSON objects."""

    def preview_table(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        content = F.to_json(F.struct(*df.columns), {"timeZone": "UTC"}).alias("content")
        return get_top_rows(df, rows).select(
            F.lit(name).alias("stage"), "row_no", content
        )

    return reduce(DataFrame.unionByName, map(preview_table, _ROW_TABLES))


def preview_candidates(
    spark: SparkSession, data_dir: str, *, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic preview of the cleaned candidate table."""
    return get_top_rows(read_candidates(spark, data_dir), rows)


def coverage_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warn with the number of district names collected and the number of requests expected."""
    records = read_table(spark, data_dir, "candidate_records")
    requests = get_expected_requests(read_table(spark, data_dir, "district_codes"))
    metrics = Publisher(spark, output_dir).publish(
        COVERAGE, compute_coverage_metrics(records, requests)
    )
    log_coverage_warning(metrics)
    return metrics
