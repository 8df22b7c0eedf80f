"""District and seat source audits: header validation, invalid rows and rejected cells."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import ROUTES, SHEET_FOOTER
from roster_analytics.functions.text import collapse_whitespace, upper_case
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.plans.refresh.documents import (
    DISTRICT_WORKBOOKS,
    REGENCY_WORKBOOKS,
    SEAT_PAGES,
    DocumentSource,
)
from roster_analytics.plans.refresh.seats import read_seat_cells, filter_rejected_cells
from roster_analytics.sources.documents import validate_headers
from roster_analytics.sources.tables import read_table


def audit_headers(source: DocumentSource, documents: DataFrame) -> DataFrame:
    """Return each document's validation result, missing required headers and extra headers."""
    return validate_headers(source.decode(documents), source.layout).select(
        F.lit(source.table).alias("source_table"),
        "doc_id",
        "verdict",
        "missing_headers",
        "other_headers",
    )


def find_invalid_sheet_rows(district_codes: DataFrame) -> DataFrame:
    """Return distinct district sheet rows that fail to produce a request, with the reason.

    A district usually has several rows, so `is_lost` is true only if no valid row matches on name
    and on whichever of code and tier are non-null. Tiers the site does not serve are excluded.
    """
    code = F.col("kode_dapil")
    raw_tier = F.col("jenis_dapil")
    tier = F.col("tier")
    problem = (
        F.when(tier.isNull(), "no_tier")
        .when(code.isNull(), "no_code")
        .when(raw_tier != tier, "misspelled_tier")
    )
    distinct_rows = (
        district_codes.groupBy(code, raw_tier, "nama_dapil")
        .agg(F.count("*").alias("row_count"))
        .withColumn("tier", collapse_whitespace(upper_case(raw_tier)))
        .filter(tier.isNull() | tier.isin(*ROUTES))
    )
    # Expand each valid row's join key so it also matches rows with a null code, tier or both.
    valid_keys = (
        distinct_rows.filter(problem.isNull())
        .withColumn("kode_dapil", F.explode(F.array(code, F.lit(None))))
        .withColumn("tier", F.explode(F.array(tier, F.lit(None))))
        .groupBy(code, tier, "nama_dapil")
        .count()
    )
    invalid_rows = distinct_rows.filter(problem.isNotNull())
    return null_safe_join(
        invalid_rows, valid_keys, ["kode_dapil", "tier", "nama_dapil"], "left"
    ).select(
        code,
        raw_tier,
        "nama_dapil",
        problem.alias("problem"),
        "row_count",
        F.isnull("count").alias("is_lost"),
    )


def source_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are unreadable, lack required columns or contain unused columns."""
    audits = (
        audit_headers(source, source.load(spark, data_dir))
        for source in (SEAT_PAGES, DISTRICT_WORKBOOKS, REGENCY_WORKBOOKS)
    )
    return reduce(DataFrame.unionByName, audits)


def seat_cell_rejects(
    spark: SparkSession, data_dir: str, *, footer: str = SHEET_FOOTER
) -> DataFrame:
    """List every non-empty seat cell excluded from the seat table, with the rejection reason."""
    return filter_rejected_cells(read_seat_cells(spark, data_dir, footer))


def district_sheet_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find district sheet rows excluded from the crawl by a missing code or invalid tier."""
    return find_invalid_sheet_rows(read_table(spark, data_dir, "district_codes"))
