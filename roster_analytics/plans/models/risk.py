"""Prediction of which lists will miss the quota, without using names or genders as features.

The model is a scorecard. Party, province and list length within a tier each shift the log-odds of
failure by their weight of evidence. The weights stay in DataFrames that are joined to the lists,
so the numbers of parties and provinces aren't limited.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import WOMEN_SHARE
from roster_analytics.functions.quota import Share
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.plans.lists import read_party_lists
from roster_analytics.plans.models.evaluation import area_under_roc, assign_split
from roster_analytics.plans.refresh.districts import with_province
from roster_analytics.sources.publishing import Publisher
from roster_analytics.sources.scratch import materialize
from roster_analytics.sources.tables import read_table

RISKS = "quota_risks"

_FACTORS = (["partai"], ["provinsi"], ["jenis_dapil", "candidates"])
# Pseudo-count, in lists, that shrinks each level's failure rate towards the overall rate.
_PRIOR_LISTS = 20


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def score_lists(lists: DataFrame, district_codes: DataFrame) -> DataFrame:
    """Fit on 'train' districts and score each list's failure `risk`. Unseen levels get weight 0."""
    features = with_province(lists, district_codes, "left").select(
        "data_id",
        *(column for factor in _FACTORS for column in factor),
        (~F.col("complies")).alias("fails"),
        assign_split(F.col("data_id")).alias("split"),
    )
    features = materialize(features, "described-lists")
    training = features.filter(F.col("split") == "train")
    failure_count = F.count_if("fails")
    list_count = F.count("*")
    base_rate = F.lit(training.agg((failure_count + 1) / (list_count + 2)).first()[0])

    level_rate = (failure_count + base_rate * _PRIOR_LISTS) / (
        list_count + _PRIOR_LISTS
    )
    weight = (_log_odds(level_rate) - _log_odds(base_rate)).alias("weight")
    scored = features.withColumn("log_odds", _log_odds(base_rate))
    for factor in _FACTORS:
        scored = (
            null_safe_join(
                scored, training.groupBy(*factor).agg(weight), factor, "left"
            )
            .withColumn("log_odds", F.col("log_odds") + F.zeroifnull("weight"))
            .drop("weight")
        )
    risk = 1 / (1 + F.exp(-F.col("log_odds")))
    return scored.select("data_id", "partai", "fails", "split", risk.alias("risk"))


def quota_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: Share = WOMEN_SHARE,
) -> DataFrame:
    """Estimate each list's risk of missing the quota from party, tier, province and length."""
    lists = read_party_lists(spark, data_dir, share)
    risks = score_lists(lists, read_table(spark, data_dir, "district_codes"))
    publisher = Publisher(spark, output_dir)
    risks = publisher.publish(RISKS, risks)
    auc_by_split = area_under_roc(risks, "fails", "risk")
    metrics = {
        f"{split}_area_under_roc": auc_by_split.get(split)
        for split in ("test", "train")
    }
    publisher.record_metrics(RISKS, metrics)
    return risks
