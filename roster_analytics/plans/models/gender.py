"""Gender inference from given names. Suggestions are for review and don't modify source tables.

The model counts how often each given-name suffix belongs to a woman. A name's estimate starts from
the overall share of women and is updated with successively longer suffixes, each weighted by its
training count. The counts stay in a DataFrame, so the number of names isn't limited.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.election import MALE, FEMALE
from roster_analytics.functions.candidates import is_male, is_female, name_key
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.plans.models.evaluation import assign_split
from roster_analytics.sources.publishing import Publisher
from roster_analytics.sources.scratch import materialize
from roster_analytics.sources.tables import read_table

SUGGESTIONS = "gender_suggestions"

_MAX_SUFFIX_LENGTH = 6
# Weight, in names, of the shorter suffixes' estimate when used as the prior for the next suffix.
_PRIOR_NAMES = 10.0


def label_names(records: DataFrame) -> DataFrame:
    """Label each distinct `nama` with its majority `known_gender` and assign its `split`."""
    gender = F.col("jenis_kelamin")
    men = F.count_if(is_male(gender))
    women = F.count_if(is_female(gender))
    majority_gender = F.when(women > men, FEMALE).when(men > women, MALE)
    split = F.when(men == women, "unknown").otherwise(assign_split(F.col("nama")))
    names = records.dropna(subset="nama").groupBy("nama")
    return names.agg(majority_gender.alias("known_gender"), split.alias("split"))


def _extract_given_name(name: Column) -> Column:
    """Extract the first word that is not an abbreviated title or initial, or an empty string."""
    return F.regexp_extract(name_key(name), r"\A(?:[^ .]*+\. ?)*+([^ ]*)", 1)


def suggest_genders(names: DataFrame) -> DataFrame:
    """Fit on the 'train' split and add `p_woman` and `suggested_gender` to the labelled names."""
    names = materialize(
        names.withColumn("given", _extract_given_name(F.col("nama"))), "labelled-names"
    )
    is_train = F.col("split") == "train"
    suffix_lengths = F.sequence(
        F.lit(0), F.least(F.length("given"), F.lit(_MAX_SUFFIX_LENGTH))
    )
    suffixes = (
        names.groupBy("given")
        .agg(
            F.count_if(is_train).alias("seen"),
            F.count_if(is_train & (F.col("known_gender") == FEMALE)).alias("women"),
        )
        .withColumn("length", F.explode(suffix_lengths))
        .withColumn("ending", F.right("given", F.col("length")))
    )
    counts = suffixes.groupBy("ending").agg(
        *(F.sum(col).alias(col) for col in ("seen", "women"))
    )

    def update_estimate(prior: Column, suffix: Column) -> Column:
        return (suffix["women"] + prior * _PRIOR_NAMES) / (
            suffix["seen"] + _PRIOR_NAMES
        )

    counts_by_length = F.sort_array(F.collect_list(F.struct("length", "seen", "women")))
    estimates = (
        null_safe_join(suffixes.drop("seen", "women"), counts, ["ending"])
        .groupBy("given")
        .agg(
            F.aggregate(counts_by_length, F.lit(0.5), update_estimate).alias("p_woman")
        )
    )
    suggestion = F.when(F.col("p_woman") >= 0.5, FEMALE).otherwise(MALE)
    scored = null_safe_join(names, estimates, ["given"]).drop("given")
    return scored.withColumn("suggested_gender", suggestion)


def compute_holdout_accuracy(suggestions: DataFrame) -> float | None:
    """Return the accuracy on the 'test' split, or None if the split is empty."""
    is_correct = (F.col("suggested_gender") == F.col("known_gender")).cast("double")
    return (
        suggestions.filter(F.col("split") == "test").agg(F.avg(is_correct)).first()[0]
    )


def infer_missing_gender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on candidate names and suggest a gender where it is missing or unrecognised."""
    names = label_names(read_table(spark, data_dir, "candidate_records"))
    publisher = Publisher(spark, output_dir)
    suggestions = publisher.publish(SUGGESTIONS, suggest_genders(names))
    publisher.record_metrics(
        SUGGESTIONS, {"test_accuracy": compute_holdout_accuracy(suggestions)}
    )
    return suggestions
