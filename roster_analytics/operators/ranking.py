"""Running totals, ranks and top-N rows per group, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster_analytics.operators.joins import null_safe_join

# With this many bands per factor of e, all 64-bit integers fall into fewer than 90,000 bands.
_BANDS_PER_MAGNITUDE = 1024


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: Column, totals: Mapping[str, str]
) -> DataFrame:
    """Add inclusive running totals per group; `totals` maps output columns to the columns to sum.

    `order` must be numeric. Tied rows get the same totals; pre-aggregate if there are many ties.
    Each group is split into log-scale bands of `order`. Rows are summed within their band, and only
    one subtotal per band is shuffled to compute the offset from the preceding bands.
    """
    band = F.floor(
        F.signum(order) * F.log1p(F.abs(order.cast("double"))) * _BANDS_PER_MAGNITUDE
    )
    banded_df = df.withColumn("_band", band)
    band_keys = [*keys, "_band"]

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = banded_df.groupBy(*band_keys).agg(
        *(
            F.zeroifnull(F.sum(F.sum(amount)).over(preceding_window)).alias(total)
            for total, amount in totals.items()
        )
    )
    band_window = Window.partitionBy(*band_keys).orderBy(order)
    sums = {
        total: F.col(total) + F.sum(amount).over(band_window)
        for total, amount in totals.items()
    }
    return (
        null_safe_join(banded_df, offsets_df, band_keys).withColumns(sums).drop("_band")
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`: 1 plus the number of higher-scoring rows in the group; null for null scores.

    `df` is read more than once, so materialize it first if it is expensive to compute.
    """
    counts_df = (
        df.filter(F.col(score_col).isNotNull()).groupBy(*keys, score_col).count()
    )
    totals_df = add_running_totals(
        counts_df, keys, -F.col(score_col), {"_reached": "count"}
    )
    ranks_df = totals_df.select(
        *keys, score_col, (F.col("_reached") - F.col("count") + 1).alias(rank_col)
    )
    return null_safe_join(df, ranks_df, [*keys, score_col], "left")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
    group_size_col: str,
) -> DataFrame:
    """Return the first `limit` rows per group, with a 1-based row number and the full group size.

    Spark rewrites a filter on `row_number` as a map-side limit per group (up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot key shuffles `limit` rows per task.
    """
    rank_window = Window.partitionBy(*keys).orderBy(*order)
    ranked_df = df.withColumn(rank_col, F.row_number().over(rank_window))
    sizes_df = df.groupBy(*keys).agg(F.count("*").alias(group_size_col))
    return null_safe_join(ranked_df.filter(F.col(rank_col) <= limit), sizes_df, keys)
