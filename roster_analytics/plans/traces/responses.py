"""Trace the parsing of response bodies into candidate fields, including malformed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.plans.refresh.crawling import classify_fetches
from roster_analytics.plans.refresh.responses import (
    CANDIDATE_FIELDS,
    filter_successful_fetches,
    read_fetch_log,
)
from roster_analytics.plans.traces.rules import trace_rule
from roster_analytics.sources.payloads import (
    read_cells,
    read_data_arrays,
    extract_field,
)


def json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fetches that remain after dropping failed requests and invalid JSON."""
    outcomes = classify_fetches(
        filter_successful_fetches(read_fetch_log(spark, data_dir))
    )
    return outcomes.filter(F.col("outcome") != "bad_json").select(
        "fetch_id", "data_id", "outcome"
    )


def complete_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fetches whose data array has no null or empty row."""
    outcomes = classify_fetches(
        filter_successful_fetches(read_fetch_log(spark, data_dir))
    )
    complete = outcomes.filter(F.col("outcome").isin("empty", "malformed", "ok"))
    return complete.select("fetch_id", "data_id", "payload_rows")


def response_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the data array of each response that has one, as rows of HTML cells."""
    bodies = filter_successful_fetches(read_fetch_log(spark, data_dir)).select(
        "fetch_id", "data_id", "body"
    )
    return read_data_arrays(bodies.dropDuplicates(["fetch_id"]), "body")


def response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each payload row with its HTML cells, numbered to match the extracted records."""
    rows = response_payloads(spark, data_dir).select(
        "fetch_id", "data_id", F.posexplode("data")
    )
    row_no = F.col("pos") + 1
    return rows.select(
        "fetch_id", "data_id", row_no.alias("row_no"), F.col("col").alias("cells")
    )


def _trace_field_extraction(
    spark: SparkSession, data_dir: str, field_name: str
) -> DataFrame:
    (field,) = (field for field in CANDIDATE_FIELDS if field.name == field_name)
    bodies = filter_successful_fetches(read_fetch_log(spark, data_dir)).select(
        "fetch_id", "body"
    )
    responses = read_cells(bodies, "body", field.cell, copy_key="fetch_id").distinct()
    cells = responses.select(F.explode("cells").alias("markup"))
    return extract_field(trace_rule(cells, ["markup"]), "markup", field)


def district_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the text node extracted as the district name from each distinct district cell."""
    return _trace_field_extraction(spark, data_dir, "dapil")


def name_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each distinct name cell with its text before and after stripping whitespace."""
    return _trace_field_extraction(spark, data_dir, "nama")


def ballot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the number parsed from each distinct ballot cell. A null invalidates its response."""
    return _trace_field_extraction(spark, data_dir, "no_urut")
