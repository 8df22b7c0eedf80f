"""Quota compliance rollups, shortfalls and what-if analysis of alternative rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import WOMEN_SHARE
from roster_analytics.functions.numbers import floor_divide, safe_divide
from roster_analytics.functions.quota import Share, others_to_withdraw, women_to_add
from roster_analytics.operators.ranking import top_n_per_group, rank_descending
from roster_analytics.plans.lists import list_total_aggregates, read_party_lists
from roster_analytics.plans.refresh.districts import with_province
from roster_analytics.sources.scratch import materialize
from roster_analytics.sources.tables import read_table

SWEPT_PERCENTAGES = range(5, 51, 5)

# Offset for each rounding mode, in hundredths, added before floor division.
_ROUNDING_OFFSETS = {"up": 99, "half_up": 50, "down": 0}
# Grain labels, indexed by the cube's grouping id.
_GRAINS = ["party_tier", "party", "tier", "all"]


def roll_up_compliance(lists: DataFrame) -> DataFrame:
    """Cube list totals by party and tier. `grain` distinguishes subtotals from null keys."""
    grain = F.get(F.lit(_GRAINS), F.grouping_id().cast("int"))
    totals = lists.cube("partai", "jenis_dapil").agg(
        *list_total_aggregates(), grain.alias("grain")
    )
    return totals.select(
        "grain",
        *totals.drop("grain").columns,
        safe_divide("complying_lists", "lists").alias("compliance_rate"),
        safe_divide("women", "candidates").alias("women_share"),
    )


def rank_provinces(lists: DataFrame, district_codes: DataFrame) -> DataFrame:
    """Rank province totals by share of women within each tier. Null provinces get no rank."""
    districts = lists.groupBy("data_id", "jenis_dapil").agg(*list_total_aggregates())
    sums = (
        F.sum(name).alias(name)
        for name in districts.drop("data_id", "jenis_dapil").columns
    )
    provinces = (
        with_province(districts, district_codes, "left")
        .groupBy("provinsi", "jenis_dapil")
        .agg(F.count("*").alias("districts"), *sums)
        .withColumn("women_share", safe_divide("women", "candidates"))
        .withColumn("score", F.when(F.isnotnull("provinsi"), F.col("women_share")))
    )
    ranked = rank_descending(
        materialize(provinces, "provinces"), ["jenis_dapil"], "score", "rank"
    )
    return ranked.withColumn("share_rank", F.col("rank").cast("int")).drop(
        "score", "rank"
    )


def compute_remedies(lists: DataFrame, share: Share = WOMEN_SHARE) -> DataFrame:
    """Count the candidates each non-compliant list must replace, add or withdraw to comply.

    `lists` must be built with the same `share`.
    """
    candidates = F.col("candidates")
    women = F.col("women")
    return lists.filter(~F.col("complies")).select(
        "data_id",
        "partai",
        "candidates",
        "women",
        "required",
        (F.col("required") - women).alias("to_replace"),
        women_to_add(candidates, women, share).alias("to_add"),
        others_to_withdraw(candidates, women, share).alias("to_withdraw"),
    )


def sweep_rules(
    lists: DataFrame, percentages: Sequence[int] = SWEPT_PERCENTAGES
) -> DataFrame:
    """Compute compliance by tier for each quota percentage and rounding mode.

    Compliance depends only on the counts of candidates and women, so lists are pre-aggregated to
    the few distinct combinations before the rules are applied.
    """
    compositions = lists.groupBy("jenis_dapil", "candidates", "women").count()
    rounding_offsets = F.map_from_arrays(
        F.lit(list(_ROUNDING_OFFSETS)), F.lit(list(_ROUNDING_OFFSETS.values()))
    )
    required = floor_divide(
        F.col("candidates") * F.col("share_pct") + F.col("hundredths"), 100
    )
    shortfall = F.greatest(required - F.col("women"), F.lit(0))
    return (
        compositions.withColumn("share_pct", F.explode(F.lit(list(percentages))))
        .select("*", F.explode(rounding_offsets).alias("rounding", "hundredths"))
        .groupBy("jenis_dapil", "share_pct", "rounding")
        .agg(
            F.sum("count").alias("lists"),
            F.sum(F.col("count") * (shortfall == 0).cast("int")).alias(
                "complying_lists"
            ),
            F.sum(F.col("count") * shortfall).alias("women_missing"),
        )
    )


def find_worst_lists(lists: DataFrame, per_party: int) -> DataFrame:
    """Return each party's lists with the largest shortfall, breaking ties by lowest share."""
    non_compliant = lists.withColumn("shortfall", F.col("required") - F.col("women"))
    non_compliant = non_compliant.filter(F.col("shortfall") > 0)
    order_by = [F.desc("shortfall"), F.asc("women_share"), F.asc("data_id")]
    worst = top_n_per_group(
        non_compliant, ["partai"], order_by, per_party, "list_rank", "failing_lists"
    )
    return worst.select(
        "partai",
        "list_rank",
        "data_id",
        "candidates",
        "women",
        "shortfall",
        "failing_lists",
    )


def party_compliance_rollup(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Aggregate quota compliance and women's share by party and tier, with subtotals."""
    return roll_up_compliance(read_party_lists(spark, data_dir, share))


def province_representation(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Rank the provinces within each tier by the share of women among their candidates."""
    district_codes = read_table(spark, data_dir, "district_codes")
    return rank_provinces(read_party_lists(spark, data_dir, share), district_codes)


def quota_shortfall(
    spark: SparkSession, data_dir: str, *, share: Share = WOMEN_SHARE
) -> DataFrame:
    """Compute the minimum replacements, additions or withdrawals each non-compliant list needs."""
    return compute_remedies(read_party_lists(spark, data_dir, share), share)


def quota_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lists that would comply under alternative quota percentages and rounding modes."""
    return sweep_rules(read_party_lists(spark, data_dir))


def worst_lists_per_party(
    spark: SparkSession,
    data_dir: str,
    *,
    per_party: int = 10,
    share: Share = WOMEN_SHARE
) -> DataFrame:
    """Return the lists with the largest quota shortfall, ten per party by default."""
    return find_worst_lists(read_party_lists(spark, data_dir, share), per_party)
