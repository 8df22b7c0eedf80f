"""Derive each district's candidate list request from the district sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.districts import build_request_id, route
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.sources.publishing import Publisher
from roster_analytics.sources.tables import read_table


def build_district_urls(district_codes: DataFrame) -> DataFrame:
    """Return each distinct code and tier with its `url_dapil`, null for an unknown tier."""
    districts = district_codes.select("kode_dapil", "jenis_dapil").distinct()
    return districts.withColumn("url_dapil", route(F.col("jenis_dapil")))


def _filter_requestable_districts(district_codes: DataFrame) -> DataFrame:
    data_id = build_request_id(F.col("jenis_dapil"), F.col("kode_dapil"))
    return district_codes.withColumn("data_id", data_id).filter(
        F.col("data_id").isNotNull()
    )


def get_expected_requests(district_codes: DataFrame) -> DataFrame:
    """Return the distinct `data_id` of every district whose tier the site serves."""
    return _filter_requestable_districts(district_codes).select("data_id").distinct()


def with_province(
    df: DataFrame, district_codes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `provinsi` by joining on `data_id`; unmatched rows are dropped unless `how` is 'left'.

    If the sheet maps a district to several provinces, the first in code point order is used.
    """
    districts = _filter_requestable_districts(district_codes).filter(
        F.col("provinsi").isNotNull()
    )
    province_lookup = districts.groupBy("data_id").agg(
        F.min("provinsi").alias("provinsi")
    )
    return null_safe_join(df, province_lookup, ["data_id"], how)


def district_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each distinct district code and tier with the route that serves its candidates."""
    routes = build_district_urls(read_table(spark, data_dir, "district_codes"))
    return Publisher(spark, output_dir).publish("district_routes", routes)


def request_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the distinct request ids whose candidate lists must be fetched."""
    requests = get_expected_requests(read_table(spark, data_dir, "district_codes"))
    return Publisher(spark, output_dir).publish("request_ids", requests)
