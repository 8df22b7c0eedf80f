"""Fit additive effects of two categorical factors by backfitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_analytics.operators.joins import null_safe_join
from roster_analytics.sources.scratch import materialize

_SWEEPS_PER_PLAN = 3


def fit_two_factors(
    cells_df: DataFrame, factor_a: str, factor_b: str, n_sweeps: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `effect` of each level of `factor_a` and `factor_b` as two DataFrames.

    `cells_df` has one row per observed pair of levels, with its number of `observations` and their
    total `deviation` from the overall mean. Effects start at 0. Each sweep updates `factor_a`, then
    `factor_b`, to the mean residual after subtracting the other factor's effects. Effects stay
    distributed, so neither factor's cardinality is limited. `cells_df` is read in every sweep and
    should be materialized.
    """
    if n_sweeps < 1:
        raise ValueError("fitting takes at least one sweep")
    effects_a = _mean_residual(cells_df.withColumn("effect", F.lit(0.0)), factor_a)
    for sweep in range(1, n_sweeps):
        effects_b = _mean_residual(
            null_safe_join(cells_df, effects_a, [factor_a]), factor_b
        )
        effects_a = _mean_residual(
            null_safe_join(cells_df, effects_b, [factor_b]), factor_a
        )
        if sweep % _SWEEPS_PER_PLAN == 0 or sweep == n_sweeps - 1:
            effects_a = materialize(effects_a, "effects")
    return effects_a, _mean_residual(
        null_safe_join(cells_df, effects_a, [factor_a]), factor_b
    )


def _mean_residual(cells_df: DataFrame, factor: str) -> DataFrame:
    residual = F.col("deviation") - F.col("observations") * F.col("effect")
    return cells_df.groupBy(factor).agg(
        (F.sum(residual) / F.sum("observations")).alias("effect")
    )
