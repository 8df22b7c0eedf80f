"""Finding license wording in documents by MinHash retrieval, in built-in expressions only.

Each text's word shingles are covered by overlapping windows, and each window is hashed into bands
that are looked up among the templates' bands. A window is much shorter than many templates, so a
band is a single minimum. If a text holds s of a template's t shingles, a band retrieves the
template whenever one of the s is lowest both in the template and in its window of w shingles. That
has a probability of at least s / (t + w - 1), and this bound sets the number of bands.

Texts are scanned where they are read and never shuffled.
"""

import math
import random
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TEMPLATE_BYTES = 16 << 20
MAX_TEMPLATE_BANDS = 4_000_000

_WINDOW, _STRIDE = 8, 6
# A 31-bit hash times a 32-bit multiplier fits a long, and its low 32 bits permute the hashes.
_HASH_MASK, _PERMUTED_BITS = (1 << 31) - 1, 32


def find_licenses(
    documents: DataFrame,
    templates: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    min_containment: float = 0.8,
    shingle_words: int = 3,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """One row per document and license found in it: `doc_id`, `license` and `containment`.

    `templates` has `license` and `text`, and is refused beyond `MAX_TEMPLATE_BYTES` or
    `MAX_TEMPLATE_BANDS`, since it is broadcast. Words are runs of letters and digits in lower case.
    `containment` is the best exact share of a template's distinct shingles that occur within twice
    its length of a window that retrieved it. A stretch of that length that reaches
    `min_containment` is overlooked with a probability of at most `miss_rate`.

    An optional array column `required` lists phrases of a template that must occur there word for
    word. They tell apart templates that differ only in a name or a version.

    Texts and templates that are null or shorter than a shingle match nothing. Repeated rows count
    once, and rows that share an id, or lack one, share their findings.
    """
    shingles = F.array_distinct(_build_shingles(_words("text"), shingle_words)).alias(
        "shingles"
    )
    none = F.array().cast("array<string>")
    phrases = F.coalesce("required", none) if "required" in templates.columns else none
    required = F.transform(
        phrases, lambda phrase: _to_padded_phrase(_words(phrase))
    ).alias("required")
    templates = (
        templates.select(
            "license", shingles, required, (2 * F.size(_words("text"))).alias("reach")
        )
        .filter(F.size("shingles") > 0)
        .distinct()
        .withColumn("template", F.xxhash64("license", "shingles", "required", "reach"))
    )
    multipliers = _generate_band_multipliers(templates, min_containment, miss_rate)
    index = _template_bands(templates, multipliers)

    words = documents.select(F.col(doc_id).alias("doc_id"), _words(text).alias("words"))
    first = F.greatest(F.col("start") - F.col("reach"), F.lit(0))
    length = F.col("start") - first + _WINDOW + F.col("reach") + shingle_words - 1
    near = F.slice("words", first + 1, length).alias("near")
    candidates = (
        _window_bands(words, shingle_words, multipliers)
        .join(F.broadcast(index), "key")
        .join(F.broadcast(templates), "template")
        .select("doc_id", "license", "shingles", "required", near)
    )
    shared = F.array_intersect(
        _build_shingles(F.col("near"), shingle_words), "shingles"
    )
    complete = F.forall(
        "required", lambda phrase: F.contains(_to_padded_phrase(F.col("near")), phrase)
    )
    return (
        candidates.groupBy("doc_id", "license")
        .agg(
            F.max(F.when(complete, F.size(shared) / F.size("shingles"))).alias(
                "containment"
            )
        )
        .filter(F.col("containment") >= min_containment)
    )


def bands_needed(collision_probability: float, miss_rate: float) -> int:
    """The fewest bands of which at least one collides with a probability of 1 - `miss_rate`."""
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _to_padded_phrase(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _join_with_space(left: Column, right: Column) -> Column:
    return F.concat(left, F.lit(" "), right)


def _build_shingles(words: Column, width: int) -> Column:
    count = F.greatest(F.size(words) - width + 1, F.lit(0))
    shifted = (F.slice(words, shift + 1, count) for shift in range(width))
    return reduce(
        lambda left, right: F.zip_with(left, right, _join_with_space), shifted
    )


def _hash_shingle(shingle: Column) -> Column:
    return F.xxhash64(shingle).bitwiseAND(_HASH_MASK).bitwiseOR(1)


def _permute_hash(shingle_hash: Column) -> Column:
    return (shingle_hash * F.col("multiplier")).bitwiseAND((1 << _PERMUTED_BITS) - 1)


def _band_key(minimum: Column) -> Column:
    return (
        F.shiftleft(F.col("band").cast("long"), _PERMUTED_BITS)
        .bitwiseOR(minimum)
        .alias("key")
    )


def _generate_band_multipliers(
    templates: DataFrame, min_containment: float, miss_rate: float
) -> Column:
    """A generator of as many bands, each with its multiplier, as the hardest template needs."""
    size = F.size("shingles")
    chance = F.greatest(size * min_containment, F.lit(1)) / (size + _WINDOW - 1)
    stored = F.octet_length(F.concat_ws(" ", "license", "shingles"))
    least, rows, total = templates.select(
        F.min(chance), F.count("*"), F.sum(stored)
    ).first()
    bands = bands_needed(least, miss_rate) if rows else 1
    if (total or 0) > MAX_TEMPLATE_BYTES or rows * bands > MAX_TEMPLATE_BANDS:
        raise ValueError(
            "the templates are too large to broadcast; scan for them in several parts"
        )
    draw = random.Random(0)
    odd_numbers = [draw.getrandbits(_PERMUTED_BITS) | 1 for _ in range(bands)]
    return F.posexplode(F.lit(odd_numbers).cast("array<long>")).alias(
        "band", "multiplier"
    )


def _template_bands(templates: DataFrame, multipliers: Column) -> DataFrame:
    minimum = F.array_min(
        F.transform("shingles", lambda shingle: _permute_hash(_hash_shingle(shingle)))
    )
    return templates.select("*", multipliers).select("template", _band_key(minimum))


def _window_bands(
    texts: DataFrame, shingle_words: int, multipliers: Column
) -> DataFrame:
    """A `key` for each window and band. Code generation keeps these rows from ever being stored."""
    hashes = F.transform(_build_shingles(F.col("words"), shingle_words), _hash_shingle)
    last = F.size("hashes") - 1
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(_STRIDE)))
    slots = {
        f"slot_{slot}": F.coalesce(
            F.get("hashes", F.least(F.col("start") + slot, last)), F.lit(0)
        )
        for slot in range(_WINDOW)
    }
    return (
        texts.withColumn("hashes", hashes)
        .withColumn("start", F.explode(starts))
        .withColumns(slots)
        .select("doc_id", "words", "start", *slots, multipliers)
        .select(
            "doc_id",
            "words",
            "start",
            _band_key(F.least(*map(_permute_hash, map(F.col, slots)))),
        )
    )
