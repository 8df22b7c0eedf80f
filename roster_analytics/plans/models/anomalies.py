"""Anomaly detection for responses that parse but probably contain a wrong or truncated list.

Baselines are computed at two levels: per district from its own responses, and per tier from its
districts. Every district counts once in the tier baseline, however often it was polled.

Most districts have only one response. The site lists parties in the same order everywhere, so such
a response is scored by how rarely other districts' lists start or end with the same party.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.candidates import is_unrecognised
from roster_analytics.functions.districts import tier_of_request
from roster_analytics.functions.text import upper_case
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.operators.ranking import add_running_totals
from roster_analytics.plans.refresh.responses import (
    FETCH_ORDER,
    filter_successful_fetches,
    decode_responses,
    read_fetch_log,
)
from roster_analytics.sources.scratch import materialize

DEFECT_COLUMNS = ("blank_fields", "unrecognised_genders", "misnumbered")

# Row counts are compared on a log scale, so this floor corresponds to about 8% variation.
_MIN_STDDEV = 0.08
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Score for a list whose district name or content hash suggests it belongs to another district.
_DISTRICT_MISMATCH_SCORE = 10.0
# Weight, in districts, of the prior on a list's first and last party, derived from party coverage.
_PRIOR_DISTRICTS = 5


def compute_response_metrics(fetch_log: DataFrame) -> DataFrame:
    """Compute row count, `parties`, `dapil` and `DEFECT_COLUMNS` per distinct well-formed response.

    Metrics are computed within each response's row, so candidate records are never shuffled.
    """
    records = F.col("records")

    def count_matching(predicate: Callable) -> Column:
        return F.zeroifnull(F.array_size(F.filter(records, predicate)))

    def has_blank_field(record: Column) -> Column:
        return (
            (record["partai"] == "") | (record["dapil"] == "") | (record["nama"] == "")
        )

    def is_out_of_sequence(record: Column, index: Column) -> Column:
        number = record["no_urut"]
        previous = F.get(records, index - 1)["no_urut"]
        return (number != 1) & ~F.try_subtract(number, previous).eqNullSafe(1)

    # A majority value is always the middle element of the sorted array.
    majority_district = F.get(
        F.sort_array(records["dapil"]), F.shiftright("payload_rows", 1)
    )
    decoded = decode_responses(filter_successful_fetches(fetch_log)).filter(
        F.col("outcome").isin("ok", "empty")
    )
    return decoded.select(
        "fetch_id",
        "data_id",
        "fetched_at",
        "payload_rows",
        majority_district.alias("dapil"),
        F.xxhash64(records).alias("digest"),
        F.array_distinct(F.transform(records["partai"], upper_case)).alias("parties"),
        count_matching(has_blank_field).alias("blank_fields"),
        count_matching(lambda row: is_unrecognised(row["jenis_kelamin"])).alias(
            "unrecognised_genders"
        ),
        count_matching(is_out_of_sequence).alias("misnumbered"),
    ).distinct()


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5)


def _compute_party_baselines(districts: DataFrame) -> DataFrame:
    """Compute, per tier and `party`, the surprisal of a list starting or ending with that party.

    Surprisal is negative log probability. The probability is estimated from the other districts
    where the party runs. For a rare party it is dominated by a prior based on the district coverage
    of the parties ordered before or after it.
    """
    index = F.col("place")
    party_count = F.size("parties")
    tier = "jenis_dapil"
    parties = (
        districts.select(
            tier, "parties", F.posexplode("parties").alias("place", "party")
        )
        .groupBy(tier, "party")
        .agg(
            F.count("*").alias("runs"),
            F.round(F.avg((index + 0.5) / party_count), 6).alias("position"),
            F.count_if(index == 0).alias("starts"),
            F.count_if(index == party_count - 1).alias("ends"),
        )
    )
    absence_surprisal = -F.log1p(-F.col("runs") / (F.col("count") + 1))
    parties = null_safe_join(parties, districts.groupBy(tier).count(), [tier])
    parties = materialize(
        parties.withColumn("absence", absence_surprisal), "party-order"
    )
    positions = parties.groupBy(tier, "position").agg(F.sum("absence").alias("own"))
    totals = positions.groupBy(tier).agg(F.sum("own").alias("total"))
    cumulative = add_running_totals(
        positions, [tier], F.col("position"), {"reached": "own"}
    )

    def compute_surprisal(count_column: str, prior_surprisal: Column) -> Column:
        leave_one_out_count = F.greatest(F.col(count_column) - 1, F.lit(0))
        prior = _PRIOR_DISTRICTS * F.exp(
            -F.least(prior_surprisal, F.lit(_DISTRICT_MISMATCH_SCORE))
        )
        return -F.log(
            (leave_one_out_count + prior) / (F.col("runs") - 1 + _PRIOR_DISTRICTS)
        )

    return null_safe_join(
        parties, null_safe_join(cumulative, totals, [tier]), [tier, "position"]
    ).select(
        tier,
        "party",
        compute_surprisal("starts", F.col("reached") - F.col("own")).alias(
            "start_surprise"
        ),
        compute_surprisal("ends", F.col("total") - F.col("reached")).alias(
            "end_surprise"
        ),
    )


def _with_baselines(metrics: DataFrame) -> DataFrame:
    """Add district, tier and party baselines, and the first `data_id` to return the same rows."""
    row_count = F.col("payload_rows")
    non_empty = metrics.filter(row_count > 0)
    districts = non_empty.groupBy("data_id", "jenis_dapil").agg(
        # Use the upper median, so the larger of two responses sets the baseline.
        (-_median(-row_count)).alias("usual_rows"),
        F.mode("dapil", deterministic=True).alias("usual_dapil"),
        F.stddev(F.log1p(row_count)).alias("own_spread"),
        F.count("*").alias("responses"),
        F.max_by("parties", F.struct(row_count, *FETCH_ORDER)).alias("parties"),
        *(
            (F.sum(defect) / F.sum(row_count)).alias(defect)
            for defect in DEFECT_COLUMNS
        ),
    )
    districts = materialize(districts, "district-norms")
    quartiles = F.percentile_approx(F.log1p("usual_rows"), [0.25, 0.5, 0.75])
    tiers = districts.groupBy("jenis_dapil").agg(
        quartiles[1].alias("tier_size"),
        ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV).alias("tier_spread"),
        _median("own_spread").alias("own_spread"),
        *(F.avg(defect).alias(f"{defect}_rate") for defect in DEFECT_COLUMNS),
    )
    first_data_id = F.min_by("data_id", F.struct(*FETCH_ORDER)).alias("first_giver")
    for key, baselines in {
        "digest": non_empty.groupBy("digest").agg(first_data_id),
        "data_id": districts.select(
            "data_id", "usual_rows", "usual_dapil", "responses"
        ),
        "jenis_dapil": tiers,
    }.items():
        metrics = null_safe_join(metrics, baselines, [key], "left")

    parties = materialize(_compute_party_baselines(districts), "party-norms")
    keys = ["jenis_dapil", "party"]
    for surprisal_column, index in {"start_surprise": 1, "end_surprise": -1}.items():
        with_party = metrics.withColumn(
            "party", F.try_element_at("parties", F.lit(index))
        )
        metrics = null_safe_join(
            with_party, parties.select(*keys, surprisal_column), keys, "left"
        )
    return metrics


def _build_anomaly_signals() -> dict[str, Column]:
    """Build an expression per signal for the deviation from its baseline; null if undetermined."""
    row_count = F.col("payload_rows")

    def score_shortfall(baseline: Column, stddev_column: str) -> Column:
        return (baseline - F.log1p(row_count)) / F.greatest(
            stddev_column, F.lit(_MIN_STDDEV)
        )

    def score_mismatch(column: str, baseline_column: str) -> Column:
        return F.when(F.col(column) != F.col(baseline_column), _DISTRICT_MISMATCH_SCORE)

    def score_excess_defects(defect: str) -> Column:
        expected = row_count * F.col(f"{defect}_rate")
        return (F.col(defect) - expected) / F.sqrt(expected + 1)

    return {
        "shorter_than_usual": score_shortfall(F.log1p("usual_rows"), "own_spread"),
        "short_for_its_tier": score_shortfall(F.col("tier_size"), "tier_spread"),
        "starts_late": F.when(F.col("responses") == 1, F.col("start_surprise")),
        "ends_early": F.when(F.col("responses") == 1, F.col("end_surprise")),
        "other_district": score_mismatch("dapil", "usual_dapil"),
        "copied_list": score_mismatch("data_id", "first_giver"),
        **{defect: score_excess_defects(defect) for defect in DEFECT_COLUMNS},
    }


def score_responses(metrics: DataFrame, threshold: float) -> DataFrame:
    """Score each response by its strongest anomaly signal, on a surprisal or z-score scale.

    A response is `suspicious` if any signal exceeds `threshold`; `reasons` names those that do.
    """
    metrics = metrics.withColumn("jenis_dapil", tier_of_request(F.col("data_id")))
    signals = _build_anomaly_signals()
    score = F.greatest(F.lit(0.0), *signals.values())
    reasons = (F.when(signal > threshold, name) for name, signal in signals.items())
    return _with_baselines(materialize(metrics, "response-measures")).select(
        "fetch_id",
        "data_id",
        "fetched_at",
        "payload_rows",
        "usual_rows",
        F.round(score, 2).alias("score"),
        (score > threshold).alias("suspicious"),
        F.concat_ws("|", *reasons).alias("reasons"),
    )


def suspicious_responses(
    spark: SparkSession, data_dir: str, *, threshold: float = 4.0
) -> DataFrame:
    """Score every response that parses, and flag those that look wrong or truncated."""
    return score_responses(
        compute_response_metrics(read_fetch_log(spark, data_dir)), threshold
    )
