"""Train/test splitting and model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_analytics.functions.numbers import safe_divide
from roster_analytics.operators.ranking import add_running_totals


def assign_split(key: Column) -> Column:
    """Deterministically assign about 20% of keys to 'test' and the rest to 'train' by hash."""
    return F.when(F.crc32(key.cast("binary")) % 5 == 0, "test").otherwise("train")


def area_under_roc(
    predictions: DataFrame, label: str, score: str
) -> dict[str, float | None]:
    """Compute ROC AUC per `split`; the value is None unless both classes are present."""
    counts = predictions.groupBy("split", score).agg(
        F.count_if(F.col(label)).alias("positives"),
        F.count_if(~F.col(label)).alias("negatives"),
    )
    cumulative = add_running_totals(
        counts, ["split"], F.col(score), {"negatives_so_far": "negatives"}
    )
    concordant = F.col("positives") * (
        F.col("negatives_so_far") - F.col("negatives") / 2
    )
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return dict(
        cumulative.groupBy("split")
        .agg(safe_divide(F.sum(concordant), pair_count))
        .take(2)
    )
