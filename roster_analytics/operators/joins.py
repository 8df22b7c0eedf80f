"""Skew-resistant joins that distribute a hot key across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_analytics.functions.numbers import ceil_divide
from roster_analytics.session import get_shuffle_partitions


def null_safe_join(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group aggregates using null-safe equality on the join keys.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. Use this for non-nullable keys too: AQE
    splits a skewed partition only if both sides come directly from a shuffle. A plain join reuses
    the aggregate's partitioning, leaving the hot key in one task, whereas null-safe keys force a
    separate shuffle of `agg_df`.

    If `keys` is empty, `agg_df` must have at most one row, whose columns are added to every row.
    """
    if not keys:
        return df.withColumns(
            {name: agg_df.select(name).scalar() for name in agg_df.columns}
        )
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(agg_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sizes: tuple[str, str],
    rows_per_salt: int = 1000,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread them across tasks.

    AQE measures skew in input bytes, so it misses keys with a large join output. Both sides must
    have the two `sizes` columns: the key's row counts on the left and right. Each side is hashed
    into salt buckets of about `rows_per_salt` rows, and each pair of buckets is joined
    independently. Rows of keys that fit in one bucket are not replicated.
    """
    salts = ("_left_salt", "_right_salt")
    bucket_counts = {
        salt: ceil_divide(F.col(size), rows_per_salt)
        for salt, size in zip(salts, sizes)
    }
    n_partitions = get_shuffle_partitions(left.sparkSession)

    def add_salts(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        replica_salts = F.sequence(
            F.lit(0).cast("long"), bucket_counts[replica_col] - 1
        )
        return (
            df.withColumn(
                hash_col, F.pmod(F.xxhash64(*df.columns), bucket_counts[hash_col])
            )
            .withColumn(replica_col, F.explode(replica_salts))
            .drop(*sizes)
            .repartition(n_partitions, *keys, *salts)
        )

    salted_left = add_salts(left, *salts)
    salted_right = add_salts(right, *reversed(salts))
    return salted_left.join(salted_right.hint("merge"), [*keys, *salts]).drop(*salts)
