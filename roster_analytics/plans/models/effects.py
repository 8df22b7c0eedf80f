"""Additive party and province effects on a list's share of women."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.operators.backfitting import fit_two_factors
from roster_analytics.plans.lists import read_party_lists
from roster_analytics.plans.refresh.districts import with_province
from roster_analytics.sources.scratch import materialize
from roster_analytics.sources.tables import read_table


def estimate_adjusted_effects(
    lists: DataFrame, district_codes: DataFrame, sweeps: int
) -> DataFrame:
    """Return the mean share of women per party and province, raw and adjusted for the other factor.

    Without the adjustment, a local party's effect would be confounded with that of its province.
    """
    cells = (
        with_province(lists.dropna(subset="partai"), district_codes)
        .groupBy(F.col("partai").alias("party"), F.col("provinsi").alias("province"))
        .agg(F.count("*").alias("observations"), F.sum("women_share").alias("shares"))
    )
    cells = materialize(cells, "party-province-cells")
    mean_share = F.sum("shares") / F.sum("observations")
    grand_mean = cells.agg(F.zeroifnull(mean_share)).first()[0]
    cells = cells.withColumn(
        "deviation", F.col("shares") - F.col("observations") * grand_mean
    )

    def summarise_factor(factor: str, effects: DataFrame) -> DataFrame:
        levels = cells.groupBy(factor).agg(
            F.sum("observations").alias("lists"), mean_share.alias("raw_share")
        )
        return levels.join(effects, factor).select(
            F.lit(factor).alias("factor"),
            F.col(factor).alias("factor_value"),
            "lists",
            "raw_share",
            F.round(F.col("effect") + grand_mean, 9).alias("adjusted_share"),
        )

    parties, provinces = fit_two_factors(cells, "party", "province", sweeps)
    return summarise_factor("party", parties).unionByName(
        summarise_factor("province", provinces)
    )


def party_province_effects(
    spark: SparkSession, data_dir: str, *, sweeps: int = 10
) -> DataFrame:
    """Estimate separate party and province effects on the share of women on lists."""
    district_codes = read_table(spark, data_dir, "district_codes")
    return estimate_adjusted_effects(
        read_party_lists(spark, data_dir), district_codes, sweeps
    )
