"""Analysis of women's ballot positions. A list can meet the quota yet place its women last."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import WOMEN_SHARE
from roster_analytics.functions.candidates import is_female
from roster_analytics.functions.numbers import (
    count_distinct_remainders,
    ceil_divide,
    safe_divide,
)
from roster_analytics.functions.quota import Share, meets_quota
from roster_analytics.operators.ranking import add_running_totals
from roster_analytics.plans.lists import head_count_aggregates, party
from roster_analytics.plans.refresh.candidates import read_candidates
from roster_analytics.sources.tables import read_table

BLOCK_LENGTH = 3


def check_placement(records: DataFrame, share: Share = WOMEN_SHARE) -> DataFrame:
    """Count each list's full blocks of three ballot numbers and how many contain no women."""
    ballot_number = F.when(F.col("no_urut") >= 1, F.col("no_urut"))
    block = ceil_divide(ballot_number, BLOCK_LENGTH).alias("block")
    blocks = records.groupBy("data_id", party(), block).agg(
        *head_count_aggregates(),
        (count_distinct_remainders(ballot_number, BLOCK_LENGTH) == BLOCK_LENGTH).alias(
            "is_full"
        ),
        F.min(F.when(is_female(F.col("jenis_kelamin")), ballot_number)).alias(
            "first_woman"
        ),
    )
    is_violation = F.col("is_full") & F.col("first_woman").isNull()
    lists = blocks.groupBy("data_id", "partai").agg(
        F.sum("candidates").alias("length"),
        meets_quota(F.sum("candidates"), F.sum("women"), share).alias("complies"),
        F.count_if("is_full").alias("full_blocks"),
        F.count_if(is_violation).alias("failing_blocks"),
        F.min(F.when(is_violation, F.col("block"))).alias("first_failing_block"),
        F.min("first_woman").alias("first_woman"),
    )
    return lists.filter(F.col("length") > 0).drop("length")


def compute_shares_by_position(candidates: DataFrame) -> DataFrame:
    """Compute the share and cumulative share of women by party, tier and ballot number."""
    keys = ["partai", "jenis_dapil"]
    numbered = candidates.filter(F.col("no_urut") >= 1)
    positions = numbered.groupBy(*keys, "no_urut").agg(*head_count_aggregates())
    running_total_cols = {"candidates_so_far": "candidates", "women_so_far": "women"}
    return add_running_totals(
        positions, keys, F.col("no_urut"), running_total_cols
    ).select(
        *positions.columns,
        safe_divide("women", "candidates").alias("women_share"),
        safe_divide("women_so_far", "candidates_so_far").alias("running_share"),
    )


def women_placement_check(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Check whether each list has a woman in every block of three ballot numbers."""
    return check_placement(read_table(spark, data_dir, "candidate_records"), share)


def women_by_ballot_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share and cumulative share of women at each ballot number, by party and tier."""
    return compute_shares_by_position(read_candidates(spark, data_dir))
