"""Exact Levenshtein distance matching using equi-joins on substring blocking keys.

A few edits leave most of a string unchanged, so only strings that share those substrings need to
be compared. This avoids a cross join without missing any matches.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster_analytics.functions.numbers import floor_divide
from roster_analytics.operators.components import connected_components
from roster_analytics.operators.fingerprints import deletion_hashes
from roster_analytics.operators.joins import null_safe_join, salted_join
from roster_analytics.operators.signatures import find_shared_signatures
from roster_analytics.sources.scratch import materialize

_DIGEST_LENGTH = 64
_NUM_SEGMENTS = 6
# The pairs of segments that edits may affect, and the possible length change of each segment.
_EDITED_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))
_LENGTH_DELTAS = list(product([-1, 0, 1], repeat=2))


def cluster_by_single_edits(
    df: DataFrame, column: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Add a `component` label shared by strings in a scope connected by a chain of single edits.

    The label is null for strings with no neighbour. `df` must have one row per scope and non-null
    string. It is read more than once, so materialize it first if it is expensive to compute.
    """
    edges = _find_single_edit_links(
        df.select(*scope, F.col(column).alias("text")), scope
    )
    components = connected_components(edges, scope)
    nodes = df.withColumn("node", _hash_if_long(F.col(column)))
    return null_safe_join(nodes, components, [*scope, "node"], "left").drop("node")


def _hash_if_long(text: Column) -> Column:
    """Return the text if it is shorter than its SHA-256 hex digest, otherwise the digest."""
    return F.when(F.length(text) < _DIGEST_LENGTH, text).otherwise(F.sha2(text, 256))


def _find_single_edit_links(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return enough single-edit edges to connect every pair of strings at edit distance 1.

    Such strings share a deletion variant, formed by deleting at most one character from each.
    Hashes identify the few shared variants, which are then compared by value. If a variant is
    itself an input string, all strings that produce it are linked to that string. Otherwise,
    strings with the same deletion position are linked to the smallest of them. Groups are bounded:
    only one string per position and alphabet character can produce a given variant.
    """
    text, position = F.col("text"), F.col("place")
    variants_df = find_shared_signatures(df, scope, "text", deletion_hashes).select(
        *scope,
        position,
        _hash_if_long(text).alias("node"),
        _hash_if_long(F.overlay(text, F.lit(""), position + 1, 1)).alias("rest"),
    )
    is_input_text = F.bool_or(F.col("node") == F.col("rest")).over(
        Window.partitionBy("rest", *scope)
    )
    min_node = F.min("node").over(Window.partitionBy("rest", *scope, position))
    target_node = F.when(is_input_text, F.col("rest")).otherwise(min_node)
    return variants_df.select(*scope, "node", target_node.alias("other"))


def match_within_two_edits(
    probes: DataFrame, options: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return distinct `probe`, `option` and `distance` rows with equal `keys` and distance <= 2."""
    groups_df = build_candidate_groups(probes, options, keys)
    is_probe = F.col("is_probe")
    probe_side = (
        groups_df.filter(is_probe).withColumnRenamed("text", "probe").drop("is_probe")
    )
    option_side = (
        groups_df.filter(~is_probe).withColumnRenamed("text", "option").drop("is_probe")
    )
    return (
        salted_join(
            probe_side, option_side, [*keys, "parts"], sizes=("probes", "options")
        )
        .select(
            *keys,
            "probe",
            "option",
            F.levenshtein("probe", "option", 2).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def build_candidate_groups(
    probes: DataFrame, options: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build small groups by `keys` and `parts` that cover all probe-option pairs within two edits.

    Each option is split into six segments, of which two edits leave at least four unchanged. It is
    indexed by every combination of four segments, and a probe looks up each combination at every
    offset the edits allow. Strings that differ only in the other two segments fall into the same
    group. That group is split recursively on the differing remainder for as long as splitting
    produces fewer rows than pairwise comparison.

    Each row has a `text`, an `is_probe` flag, and its group's `probes` and `options` counts.
    """
    sides = (
        probes.select(
            *keys, F.col("probe").alias("text"), F.lit(True).alias("is_probe")
        ),
        options.select(*keys, "option", F.lit(False)),
    )
    texts_df = sides[0].union(sides[1]).dropna().distinct()
    pending_df = texts_df.withColumns({"parts": F.lit(0), "rest": F.col("text")})
    n_probes = F.col("probes")
    n_options = F.col("options")
    split_cost = len(_EDITED_SEGMENT_PAIRS) * (
        n_probes * len(_LENGTH_DELTAS) + n_options
    )
    should_split = F.col("can_shrink") & (n_probes * n_options > split_cost)
    final_dfs = []
    while True:
        groups_df = materialize(
            _filter_matchable_groups(_add_blocking_keys(pending_df, keys), keys),
            "edit-groups",
        )
        final_dfs.append(groups_df.filter(~should_split).drop("rest", "can_shrink"))
        if (pending_df := groups_df.filter(should_split)).isEmpty():
            return reduce(lambda acc, df: acc.union(df), final_dfs)


def _add_blocking_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each pair of possibly edited segments of `rest`, hash the other segments into `parts`."""

    def build_patterns(length_deltas: Sequence[tuple[int, int]]) -> Column:
        patterns = [
            [*pair, *deltas]
            for pair in _EDITED_SEGMENT_PAIRS
            for deltas in length_deltas
        ]
        return F.from_json(F.lit(str(patterns)), "array<array<int>>")

    first_index, second_index, first_delta, second_delta = (
        F.col("choice")[i] for i in range(4)
    )
    remainder = F.col("rest")
    length = F.length(remainder) - first_delta - second_delta

    def get_offset(segment_index: Column) -> Column:
        return floor_divide(segment_index * length, _NUM_SEGMENTS).cast("int")

    bounds = [
        F.lit(0),
        get_offset(first_index),
        get_offset(first_index + 1) + first_delta,
        get_offset(second_index) + first_delta,
        get_offset(second_index + 1) + first_delta + second_delta,
        F.length(remainder),
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        F.substring(remainder, begin + 1, end - begin)
        for begin, end in pairwise(bounds)
    )
    edit_patterns = F.when(F.col("is_probe"), build_patterns(_LENGTH_DELTAS)).otherwise(
        build_patterns([(0, 0)])
    )
    return (
        df.withColumn("choice", F.explode(edit_patterns))
        .filter((length >= 0) & (bounds[1] <= bounds[2]) & (bounds[3] <= bounds[4]))
        .select(
            *keys,
            "text",
            "is_probe",
            F.xxhash64(
                "parts", length, first_index, second_index, prefix, middle, suffix
            ).alias("parts"),
            F.concat(first_segment, second_segment).alias("rest"),
        )
        .distinct()
    )


def _filter_matchable_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the groups that have both a probe and an option, and add their sizes."""
    is_probe = F.col("is_probe")
    sizes_df = df.groupBy(*keys, "parts").agg(
        F.count_if(is_probe).alias("probes"),
        F.count_if(~is_probe).alias("options"),
        F.bool_or(~is_probe & (F.length("rest") > 2)).alias("can_shrink"),
    )
    return null_safe_join(
        df, sizes_df.filter(F.least("probes", "options") > 0), [*keys, "parts"]
    )
