"""Party lists, the unit that the quota applies to: one party's candidates under one request id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import WOMEN_SHARE
from roster_analytics.functions.candidates import is_unrecognised, is_female
from roster_analytics.functions.districts import tier_of_request
from roster_analytics.functions.numbers import safe_divide
from roster_analytics.functions.quota import Share, meets_quota, women_required
from roster_analytics.functions.text import upper_case
from roster_analytics.sources.tables import read_table


def party() -> Column:
    """Return `partai` in upper case, for use as a case-insensitive grouping key."""
    return upper_case(F.col("partai")).alias("partai")


def head_count_aggregates() -> list[Column]:
    """Return aggregate expressions for `candidates` (rows with a ballot number) and `women`."""
    women = F.count_if(is_female(F.col("jenis_kelamin")))
    return [F.count("no_urut").alias("candidates"), women.alias("women")]


def list_total_aggregates() -> list[Column]:
    """Return the `lists`, `complying_lists`, `candidates` and `women` party list aggregates."""
    return [
        F.count("*").alias("lists"),
        F.count_if("complies").alias("complying_lists"),
        F.sum("candidates").alias("candidates"),
        F.sum("women").alias("women"),
    ]


def party_lists(records: DataFrame, share: Share = WOMEN_SHARE) -> DataFrame:
    """Compute candidate counts and quota compliance per `data_id` and `partai`.

    Lists without a numbered candidate are dropped. Duplicate records are counted, and a null party
    forms its own group. Unlike the published report, this never merges districts that share a name.
    """
    candidates = F.col("candidates")
    women = F.col("women")
    unrecognised = F.count_if(is_unrecognised(F.col("jenis_kelamin")))
    return (
        records.groupBy("data_id", party())
        .agg(*head_count_aggregates(), unrecognised.alias("unrecognised"))
        .filter(candidates > 0)
        .withColumns(
            {
                "jenis_dapil": tier_of_request(F.col("data_id")),
                "women_share": safe_divide(women, candidates),
                "required": women_required(candidates, share),
                "complies": meets_quota(candidates, women, share),
            }
        )
    )


def read_party_lists(
    spark: SparkSession, data_dir: str, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Read the stored candidate records and aggregate them into party lists."""
    return party_lists(read_table(spark, data_dir, "candidate_records"), share)
