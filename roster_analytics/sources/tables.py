"""Input table schemas and readers.

Each table is a `<name>.parquet` file or directory under a single data directory.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from roster_analytics.election import SHEET_DISTRICTS
from roster_analytics.sources import filesystem

_LONG_SEAT_TABLE_SCHEMA = "dapil string, jumlah_kursi string, wilayah string"

SCHEMAS = {
    "district_codes": (
        "kode_dapil string, jenis_dapil string, nama_dapil string, provinsi string, wilayah string"
    ),
    "national_seats": _LONG_SEAT_TABLE_SCHEMA,
    "provincial_seats": _LONG_SEAT_TABLE_SCHEMA,
    "regency_seats": (
        "provinsi string, kode_kabko string, nama_kabko string, "
        + ", ".join(f"alokasi_{number} string" for number in SHEET_DISTRICTS)
    ),
    "candidate_records": (
        "data_id string, partai string, dapil string, no_urut bigint, nama string, "
        "jenis_kelamin string, fetched_at timestamp"
    ),
    "fetch_log": (
        "fetch_id bigint, data_id string, fetched_at timestamp, http_status int, body string, "
        "error_text string, elapsed_ms int"
    ),
    "seat_pages": "page_id bigint, kind string, url string, html string",
    "workbooks": "file_id bigint, kind string, url string, file_bytes binary",
    "pages": "page_id bigint, url string, html string",
}

# Spark's file splits are at least 4 MiB, but decoding justifies a task from as little as 128 KiB.
_MIN_SCAN_BYTES = 4 << 20
_MIN_DECODE_BYTES = 128 << 10
_MAX_ROW_GROUP_BYTES = 2 << 30


def table_path(base_dir: str, name: str) -> str:
    """Return the path of a table in a data or output directory."""
    return filesystem.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_decoding(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of documents or responses, partitioned for parallel decoding."""
    return ensure_parallelism(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def ensure_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame just read from `path` if its scan would use too few cores.

    Only tables with too few bytes or row groups to scan in parallel are shuffled. Large tables
    keep their input partitioning.
    """
    spark = df.sparkSession
    size_bytes = filesystem.total_bytes(spark, path)
    target_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_DECODE_BYTES
    )
    min_tasks = target_tasks // 2 + 1
    return (
        df
        if _has_enough_scan_tasks(df, size_bytes, min_tasks)
        else df.repartition(target_tasks)
    )


def _has_enough_scan_tasks(df: DataFrame, size_bytes: int, min_tasks: int) -> bool:
    """Return whether scanning the table yields at least `min_tasks` non-empty partitions."""
    if 1 + size_bytes // _MIN_SCAN_BYTES < min_tasks:
        return False
    if (
        1 + size_bytes // _MAX_ROW_GROUP_BYTES >= min_tasks
        or len(files := df.inputFiles()) >= min_tasks
    ):
        return True
    return (
        sum(
            filesystem.count_row_groups(df.sparkSession, unquote(file))
            for file in files
        )
        >= min_tasks
    )
