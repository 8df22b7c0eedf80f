"""Trace the transformations from seat documents to the seat table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import NATIONAL, PROVINCIAL, SHEET_FOOTER
from roster_analytics.functions.districts import format_regency_district
from roster_analytics.functions.numbers import parse_rounded_int
from roster_analytics.functions.text import trim_spaces
from roster_analytics.plans.refresh.documents import REGENCY_WORKBOOKS
from roster_analytics.plans.refresh.seats import (
    read_seat_cells,
    sheet_row_reject_reason,
    unpivot_allocations,
)
from roster_analytics.plans.traces.rules import trace_rule
from roster_analytics.sources.documents import decode_documents, extract_document_cells
from roster_analytics.sources.html_table import first_table_rows
from roster_analytics.sources.tables import read_for_decoding, read_table
from roster_analytics.sources.workbook import first_sheet_rows


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show every non-empty cell in each workbook's first sheet, regardless of its headers."""
    files = read_for_decoding(spark, data_dir, "workbooks").select(
        "file_id", "file_bytes"
    )
    return extract_document_cells(
        decode_documents(files, "file_bytes", first_sheet_rows)
    )


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show every non-empty cell in each seat page's first table, regardless of its headers."""
    pages = read_for_decoding(spark, data_dir, "seat_pages").select("page_id", "html")
    return extract_document_cells(decode_documents(pages, "html", first_table_rows))


def seat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show all rows of the two long-format seat tables, including headings, tagged by tier."""
    national = read_table(spark, data_dir, "national_seats")
    provincial = read_table(spark, data_dir, "provincial_seats")
    return national.withColumn("jenis_dapil", F.lit(NATIONAL)).unionByName(
        provincial.withColumn("jenis_dapil", F.lit(PROVINCIAL))
    )


def filled_seat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the rows of the two long-format seat tables, excluding headings (null seat counts)."""
    return seat_lines(spark, data_dir).dropna(subset="jumlah_kursi")


def regency_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the stored regency seats with the original headers, for comparison with the workbook."""
    header_mapping = dict(REGENCY_WORKBOOKS.layout.required)
    return read_table(spark, data_dir, "regency_seats").withColumnsRenamed(
        header_mapping
    )


def regency_rows(
    spark: SparkSession, data_dir: str, *, footer: str = SHEET_FOOTER
) -> DataFrame:
    """Show the regency sheet rows, excluding footers and rows without a province."""
    return read_table(spark, data_dir, "regency_seats").filter(
        sheet_row_reject_reason(footer).isNull()
    )


def allocation_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the regency sheet unpivoted to one row per non-null allocation."""
    cells = unpivot_allocations(read_table(spark, data_dir, "regency_seats"))
    return cells.select(
        "provinsi", "kode_kabko", "nama_kabko", "district_no", "cell_text"
    )


def regency_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the district name built from each regency or city name and district number."""
    district_name = format_regency_district(F.col("nama_kabko"), F.col("district_no"))
    return trace_rule(
        allocation_cells(spark, data_dir),
        ["nama_kabko", "district_no"],
        dapil=district_name,
    )


def seat_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each row of the merged seat table with its source table and cell."""
    return (
        read_seat_cells(spark, data_dir).filter(F.col("reason").isNull()).drop("reason")
    )


def trimmed_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each area name in the seat sources before and after trimming."""
    regency_names = read_table(spark, data_dir, "regency_seats").select("nama_kabko")
    area_names = (
        seat_lines(spark, data_dir)
        .select("dapil")
        .union(regency_names)
        .toDF("area_name")
    )
    return trace_rule(
        area_names, ["area_name"], trimmed=trim_spaces(F.col("area_name"))
    )


def seat_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the seat count parsed from each distinct cell text."""
    seat_count = parse_rounded_int(F.col("cell_text"))
    return trace_rule(
        read_seat_cells(spark, data_dir), ["cell_text"], jumlah_kursi=seat_count
    )
