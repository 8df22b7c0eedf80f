"""Build the seat table from two long-format seat tables and the wide-format regency sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import (
    NATIONAL,
    PROVINCIAL,
    REGENCY,
    SHEET_DISTRICTS,
    SHEET_FOOTER,
)
from roster_analytics.functions.districts import format_regency_district
from roster_analytics.functions.numbers import parse_rounded_int
from roster_analytics.functions.text import trim_spaces
from roster_analytics.sources.publishing import Publisher, raise_on_rejects
from roster_analytics.sources.tables import read_table

SEATS = "seats"
SEAT_SOURCES = ("national_seats", "provincial_seats", "regency_seats")
SEAT_KEY = ["jenis_dapil", "dapil"]


def sheet_row_reject_reason(footer: str = SHEET_FOOTER) -> Column:
    """Return a regency sheet row's reject reason: 'no_province', 'footer', or null if valid."""
    province = F.col("provinsi")
    return F.when(province.isNull(), "no_province").when(province == footer, "footer")


def unpivot_allocations(regency: DataFrame) -> DataFrame:
    """Unpivot non-null allocations into rows with `column_name`, `district_no` and `cell_text`."""
    allocation_cols = [f"alokasi_{district_no}" for district_no in SHEET_DISTRICTS]
    return (
        regency.unpivot(
            regency.drop(*allocation_cols).columns,
            allocation_cols,
            "column_name",
            "cell_text",
        )
        .filter(F.col("cell_text").isNotNull())
        .withColumn("district_no", F.substring_index("column_name", "_", -1))
    )


def extract_long_table_cells(
    df: DataFrame, source_table: str, tier: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Extract non-null seat cells from a one-district-per-row table. See `extract_seat_cells`."""
    cells = df.filter(F.col("jumlah_kursi").isNotNull()).select(
        *carry,
        F.lit(source_table).alias("source_table"),
        F.lit("jumlah_kursi").alias("column_name"),
        F.col("dapil").alias("area_name"),
        F.col("jumlah_kursi").alias("cell_text"),
        F.lit(None).cast("string").alias("reason"),
        F.lit(tier).alias("jenis_dapil"),
        trim_spaces(F.col("dapil")).alias("dapil"),
        F.lit(None).cast("string").alias("kode_dapil"),
    )
    return _with_seat_count(cells)


def extract_regency_sheet_cells(
    regency: DataFrame, footer: str = SHEET_FOOTER, carry: Sequence[str] = ()
) -> DataFrame:
    """Extract non-null seat cells from the wide regency sheet. See `extract_seat_cells`."""
    district_no = F.col("district_no")
    cells = unpivot_allocations(regency).select(
        *carry,
        F.lit("regency_seats").alias("source_table"),
        "column_name",
        F.col("nama_kabko").alias("area_name"),
        "cell_text",
        sheet_row_reject_reason(footer).alias("reason"),
        F.lit(REGENCY).alias("jenis_dapil"),
        format_regency_district(F.col("nama_kabko"), district_no).alias("dapil"),
        F.concat("kode_kabko", F.lpad(district_no, 2, "0")).alias("kode_dapil"),
    )
    return _with_seat_count(cells)


def _with_seat_count(cells: DataFrame) -> DataFrame:
    seat_count = parse_rounded_int(F.col("cell_text"))
    reason = F.coalesce("reason", F.when(seat_count.isNull(), "invalid"))
    return cells.withColumns({"jumlah_kursi": seat_count, "reason": reason})


def extract_seat_cells(
    national: DataFrame,
    provincial: DataFrame,
    regency: DataFrame,
    footer: str = SHEET_FOOTER,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return every non-null seat cell with its source, district, and seat count or reject `reason`.

    The `carry` columns, such as a document id, are passed through from all three tables.
    """
    return (
        extract_long_table_cells(national, "national_seats", NATIONAL, carry)
        .unionByName(
            extract_long_table_cells(provincial, "provincial_seats", PROVINCIAL, carry)
        )
        .unionByName(extract_regency_sheet_cells(regency, footer, carry))
    )


def build_seat_table(cells: DataFrame) -> DataFrame:
    """Build the seat table. Its key is not unique: a regency and a city can share a name."""
    return cells.filter(F.col("reason").isNull()).select(*SEAT_KEY, "jumlah_kursi")


def filter_rejected_cells(cells: DataFrame) -> DataFrame:
    """Return the cells excluded from the seat table, with their raw values and reject reason."""
    return cells.filter(F.col("reason").isNotNull()).drop(
        *SEAT_KEY, "kode_dapil", "jumlah_kursi"
    )


def summarise_seat_keys(seats: DataFrame) -> DataFrame:
    """Compute `seat_rows`, `min_seats` and `max_seats` per tier and district name."""
    return seats.groupBy(*SEAT_KEY).agg(
        F.count("*").alias("seat_rows"),
        F.min("jumlah_kursi").alias("min_seats"),
        F.max("jumlah_kursi").alias("max_seats"),
    )


def get_unambiguous_seats(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `jumlah_kursi` per key from the valid cells, or null if their values conflict."""
    min_seats = F.min("jumlah_kursi")
    max_seats = F.max("jumlah_kursi")
    valid_cells = cells.filter(F.col("reason").isNull())
    return valid_cells.groupBy(*keys).agg(
        F.when(min_seats == max_seats, min_seats).alias("jumlah_kursi")
    )


def read_seat_cells(
    spark: SparkSession, data_dir: str, footer: str = SHEET_FOOTER
) -> DataFrame:
    """Read the three source tables and extract their seat cells."""
    return extract_seat_cells(
        *(read_table(spark, data_dir, name) for name in SEAT_SOURCES), footer=footer
    )


def read_seats(
    spark: SparkSession, data_dir: str, footer: str = SHEET_FOOTER
) -> DataFrame:
    """Read the three source tables and build the seat table."""
    return build_seat_table(read_seat_cells(spark, data_dir, footer))


def publish_seats(
    publisher: Publisher, cells: DataFrame, strict: bool = False
) -> DataFrame:
    """Publish the seat table and quarantine the rejected cells.

    With `strict`, a non-numeric cell fails the run before the existing table is overwritten.
    """
    if strict:
        raise_on_rejects(
            filter_rejected_cells(cells).filter(F.col("reason") == "invalid"),
            "invalid seat cell",
        )
    tables = {
        SEATS: build_seat_table(cells),
        "quarantine/seat_cells": filter_rejected_cells(cells),
    }
    seats, _ = publisher.publish_all(tables)
    return seats


def district_seats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    footer: str = SHEET_FOOTER,
    strict: bool = False,
) -> DataFrame:
    """Merge the stored national, provincial and regency seats into the published seat table."""
    cells = read_seat_cells(spark, data_dir, footer)
    return publish_seats(Publisher(spark, output_dir), cells, strict)
