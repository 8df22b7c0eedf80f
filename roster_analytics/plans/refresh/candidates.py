"""The candidate table: collected records with their tier and normalised party and gender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.candidates import clean_gender
from roster_analytics.functions.districts import tier_of_request
from roster_analytics.plans.lists import party
from roster_analytics.sources.publishing import Publisher
from roster_analytics.sources.tables import read_table

CANDIDATES = "candidates"
CANDIDATE_COLUMNS = [
    "partai",
    "jenis_dapil",
    "dapil",
    "no_urut",
    "nama",
    "jenis_kelamin",
]


def clean_records(records: DataFrame) -> DataFrame:
    """Clean party and gender and add `jenis_dapil`. No row or column is dropped."""
    return records.withColumns(
        {
            "partai": party(),
            "jenis_dapil": tier_of_request(F.col("data_id")),
            "jenis_kelamin": clean_gender(F.col("jenis_kelamin")),
        }
    )


def build_candidate_table(records: DataFrame) -> DataFrame:
    """Clean the records and select the published columns."""
    return clean_records(records).select(*CANDIDATE_COLUMNS)


def read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored records and build the candidate table."""
    return build_candidate_table(read_table(spark, data_dir, "candidate_records"))


def clean_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the stored candidate records and publish them with their tier."""
    return Publisher(spark, output_dir).publish(
        CANDIDATES, read_candidates(spark, data_dir)
    )
