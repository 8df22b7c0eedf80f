"""Trigram similarity self-join using MinHash LSH banding and exact Jaccard verification.

Candidate pairs must pass two filters. The LSH filter requires all five MinHash values of a band to
match, which is rare for dissimilar texts (Broder, "On the Resemblance and Containment of
Documents", 1997). The positional prefix filter sorts trigrams by ascending frequency and requires
a match early enough that the threshold is still reachable (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008). The second filter has no false negatives and prunes
pairs that only share a long substring, such as a first name.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_analytics.functions.numbers import floor_divide, ceil_divide
from roster_analytics.operators import fingerprints
from roster_analytics.operators.joins import null_safe_join, salted_join
from roster_analytics.operators.signatures import find_shared_signatures
from roster_analytics.sources.scratch import materialize

HASHES_PER_BAND = 5

# Texts in a bucket share a band and a trigram, and can be paired with exactly the same texts.
_BUCKET_KEYS = ["group", "size", "largest_partner"]


def find_similar_pairs(
    texts: DataFrame,
    column: str,
    scope: Sequence[str],
    threshold: float,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Return pairs `text_a` < `text_b` in each scope with Jaccard `similarity` >= `threshold`.

    Similarities are exact, so there are no false positives. A pair at the threshold is missed with
    probability `miss_rate`, and more similar pairs far less often. Texts shorter than three
    characters never match. `texts` must have one row per non-null scope and text. It is read
    twice, so materialize it first if it is expensive to compute.
    """
    pairs = find_candidate_pairs(texts, column, scope, threshold, miss_rate).distinct()
    trigrams_a = _trigrams("text_a")
    trigrams_b = _trigrams("text_b")
    similarity = F.size(F.array_intersect(trigrams_a, trigrams_b)) / F.size(
        F.array_union(trigrams_a, trigrams_b)
    )
    return pairs.withColumn("similarity", similarity).filter(
        F.col("similarity") >= threshold
    )


def find_candidate_pairs(
    texts: DataFrame,
    column: str,
    scope: Sequence[str],
    threshold: float,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Return pairs that pass the LSH and prefix filters, once per matching band and trigram."""
    texts = texts.select(*scope, F.col(column).alias("text")).filter(
        F.length("text") >= 3
    )
    num_bands = bands_needed(threshold, miss_rate)
    signature_fn = partial(
        fingerprints.minhash_bands, bands=num_bands, hashes_per_band=HASHES_PER_BAND
    )
    members = _deduplicate_bands(
        find_shared_signatures(texts, scope, "text", signature_fn), scope
    )
    postings = materialize(
        _build_postings(members, scope, Fraction(str(threshold))), "trigram-postings"
    )
    bucket_pairs = materialize(_find_compatible_buckets(postings), "bucket-pairs")

    def build_join_side(side: str) -> DataFrame:
        keyed_pairs = bucket_pairs.select(
            "*", *(f"{side}.{field}" for field in _BUCKET_KEYS)
        )
        return null_safe_join(postings, keyed_pairs, _BUCKET_KEYS).select(
            *scope, *bucket_pairs.columns, F.col("text").alias(f"text_{side}")
        )

    text_cols = F.col("text_one"), F.col("text_other")
    return (
        salted_join(
            build_join_side("one"),
            build_join_side("other"),
            ["one", "other", *scope],
            ("n_one", "n_other"),
        )
        .filter((F.col("one") != F.col("other")) | (text_cols[0] < text_cols[1]))
        .select(
            *scope,
            F.least(*text_cols).alias("text_a"),
            F.greatest(*text_cols).alias("text_b"),
        )
    )


def bands_needed(threshold: float, miss_rate: float) -> int:
    """Return the band count that limits the false negative rate at `threshold` to `miss_rate`."""
    if not (0.5 <= threshold < 1 and 0 < miss_rate < 1):
        raise ValueError(
            "the threshold must lie in [0.5, 1) and the miss rate in (0, 1)"
        )
    return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**HASHES_PER_BAND)))


def _trigrams(column: str) -> Column:
    return F.array_distinct(F.arrow_udf(fingerprints.trigrams, "array<bigint>")(column))


def _deduplicate_bands(members: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Collect each text's shared `bands`, deduplicating bands with identical sets of texts."""
    members = materialize(members, "band-members")
    band_keys = [*scope, "signature"]
    content_hashes = members.groupBy(*band_keys).agg(
        F.bit_xor(F.xxhash64("text")).alias("content")
    )
    grouped = null_safe_join(members, content_hashes, band_keys).groupBy(*scope, "text")
    return materialize(
        grouped.agg(F.collect_set("content").alias("bands")), "banded-texts"
    )


def _build_postings(
    members: DataFrame, scope: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Build an inverted index with one posting per text, shared band and shared prefix trigram.

    The prefix holds every trigram that could be the rarest one shared by a similar pair. Texts of
    sizes a and b are similar only if they share at least t / (1 + t) * (a + b) trigrams, so the
    number remaining from a given position bounds the size of any text matched there.
    """
    trigrams = members.select(
        *scope, "text", F.explode(_trigrams("text")).alias("trigram")
    )
    frequencies = trigrams.groupBy(*scope, "trigram").count()
    sorted_trigrams = (
        null_safe_join(trigrams, frequencies, [*scope, "trigram"])
        .groupBy(*scope, "text")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "trigram"))).alias(
                "by_rarity"
            )
        )
    )
    size, (numerator, denominator) = (
        F.size("by_rarity").cast("long"),
        threshold.as_integer_ratio(),
    )
    prefix = F.slice(
        "by_rarity",
        1,
        (size - ceil_divide(size * numerator, denominator) + 1).cast("int"),
    )
    max_match_size = (
        floor_divide((size - F.col("place")) * (numerator + denominator), numerator)
        - size
    )
    return (
        sorted_trigrams.join(members, [*scope, "text"])
        .select("*", F.posexplode(prefix).alias("place", "entry"))
        .filter(F.col("entry.count") > 1)
        .withColumn("band", F.explode("bands"))
        .select(
            *scope,
            "text",
            F.xxhash64(*scope, "band", "entry.trigram").alias("group"),
            size.alias("size"),
            max_match_size.alias("largest_partner"),
        )
    )


def _find_compatible_buckets(postings: DataFrame) -> DataFrame:
    """Return bucket pairs (`one`, `other`) that pass the size filter, with their text counts.

    The number of buckets per group is bounded by text length, regardless of the number of texts.
    """
    buckets = postings.groupBy(*_BUCKET_KEYS).count()
    left, right = (
        buckets.select(
            "group",
            F.struct(*_BUCKET_KEYS).alias(side),
            F.col("count").alias(f"n_{side}"),
        )
        for side in ("one", "other")
    )
    left_bucket = F.col("one")
    right_bucket = F.col("other")
    return (
        left.join(right, "group")
        .filter(
            (left_bucket < right_bucket)
            | ((left_bucket == right_bucket) & (F.col("n_one") > 1))
        )
        .filter(left_bucket["size"] <= right_bucket["largest_partner"])
        .filter(right_bucket["size"] <= left_bucket["largest_partner"])
        .drop("group")
    )
