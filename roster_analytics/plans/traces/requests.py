"""Trace the transformations from the district sheet to request ids, and from ids back to tiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import REGENCY, ROUTES
from roster_analytics.functions.districts import (
    build_request_id,
    route,
    tier_of_request,
)
from roster_analytics.plans.refresh.districts import build_district_urls
from roster_analytics.plans.traces.rules import trace_rule
from roster_analytics.sources.tables import read_table


def distinct_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each distinct row of the district sheet with its occurrence count."""
    sheet = read_table(spark, data_dir, "district_codes")
    return trace_rule(sheet, sheet.columns)


def tier_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the route for each raw tier value. Districts without a route are never fetched."""
    sheet = read_table(spark, data_dir, "district_codes")
    return trace_rule(sheet, ["jenis_dapil"], url_dapil=route(F.col("jenis_dapil")))


def districts_on_route(
    spark: SparkSession, data_dir: str, *, route_name: str = ROUTES[REGENCY]
) -> DataFrame:
    """List the districts served by a route, to show the impact of an outage."""
    district_urls = build_district_urls(read_table(spark, data_dir, "district_codes"))
    return district_urls.filter(F.col("url_dapil") == route_name)


def code_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the request id built for each tier and district code, including missing codes."""
    sheet = read_table(spark, data_dir, "district_codes")
    data_id = build_request_id(F.col("jenis_dapil"), F.col("kode_dapil"))
    return trace_rule(sheet, ["jenis_dapil", "kode_dapil"], data_id=data_id)


def request_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the tier published for each collected request id."""
    records = read_table(spark, data_dir, "candidate_records")
    return trace_rule(
        records, ["data_id"], jenis_dapil=tier_of_request(F.col("data_id"))
    )
