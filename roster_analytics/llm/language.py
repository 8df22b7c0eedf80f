"""Compression-based language identification.

Each language has a zstandard raw-content dictionary made of sample text in that language. A
document compresses best with the dictionary that contains most of its words and syllables. Letter
frequencies alone have no effect, so strings of random letters get an arbitrary language.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_analytics.llm.batches import (
    TextKernel,
    apply_text_kernel,
    lengths_to_offsets,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_MARGIN = 0.02

_SAMPLING_RANGE = 1 << 53
_LETTER_PATTERN = r"\p{L}"
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_LANGUAGE_NEUTRAL_BYTES = (string.digits + string.punctuation).encode()
# Compress chunks separately, or a long text would act as its own dictionary and mask the
# differences between languages.
_CHUNK_BYTES = 1024
# Padding makes even the shortest chunk compressible; a chunk stored uncompressed gives no signal.
_PADDING = bytes(32)

Dictionaries = dict[str, bytes]


def train_dictionaries(
    labelled: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    *,
    sample_rows: int = 512,
    excerpt_chars: int = 384,
    dictionary_bytes: int = 128 << 10,
) -> Dictionaries:
    """Build one compression dictionary per language, ordered by descending language frequency.

    Each dictionary consists of distinct excerpts from at most `sample_rows` rows of its language.
    Rows and excerpts are sampled by hash, so the result is independent of partitioning. Rows with
    a null label or no letters are ignored. Raises `ValueError` if there are more than
    `MAX_LANGUAGES` labels.
    """
    sample_key = (
        F.pmod(F.xxhash64(doc_id, text), F.lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    )
    rows = labelled.select(label, text, sample_key).toDF("label", "text", "draw")
    rows = rows.filter(
        F.col("label").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    counts_df = rows.groupBy("label").agg(F.approx_count_distinct("draw").alias("rows"))
    label_counts = dict(
        counts_df.orderBy(F.desc("rows"), "label").take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"column {label} holds more than {MAX_LANGUAGES} languages")

    # Prefilter to about twice the sample size, to avoid gathering all of a language's rows.
    fractions = F.map_from_arrays(
        F.lit(list(label_counts)).cast("array<string>"),
        F.lit([(2 * sample_rows + 32) / count for count in label_counts.values()]).cast(
            "array<double>"
        ),
    )
    num_offsets = F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(F.hash("text"), num_offsets) + 1, excerpt_chars
    )
    sampled_df = rows.filter(F.col("draw") < fractions[F.col("label")]).withColumn(
        "text", excerpt
    )
    sample = sampled_df.distinct().toArrow().sort_by("draw")

    def build_dictionary(language: str) -> bytes:
        excerpts = sample.filter(pc.field("label") == language)["text"][:sample_rows]
        return b" ".join(dict.fromkeys(_normalize_texts(excerpts)))[:dictionary_bytes]

    return {language: build_dictionary(language) for language in label_counts}


def identify_language(
    documents: DataFrame,
    dictionaries: Dictionaries,
    text: str = "text",
    *,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `rejected`, based on each row's full text.

    `score` is the fraction of compressed bytes that the best dictionary saves over the second best,
    from 0 to 1. A row is `rejected` when this margin is below `min_margin`. Ties go to the earlier
    dictionary with a score of 0; with only one dictionary, the score is 1. Texts that are null or
    have no letters are labelled 'und', score 0 and are rejected, as are all texts when
    `dictionaries` is empty.
    """
    prediction = F.col("lang_pred")
    return documents.withColumn(
        "lang_pred", _predict_language(text, dictionaries, min_margin)
    ).withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_unidentified(
    documents: DataFrame,
    dictionaries: Dictionaries,
    text: str = "text",
    *,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Drop rows that `identify_language` would reject, leaving the rest unchanged."""
    return documents.filter(
        ~_predict_language(text, dictionaries, min_margin)["rejected"]
    )


def _predict_language(
    text: str, dictionaries: Dictionaries, min_margin: float
) -> Column:
    kernel_factory = partial(_build_classifier, dictionaries, min_margin)
    return apply_text_kernel(
        text,
        kernel_factory,
        "struct<lang_pred: string, score: double, rejected: boolean>",
    )


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Lowercase texts, map whitespace to spaces and strip language-neutral digits and punctuation."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        text.translate(_WHITESPACE_TO_SPACE, _LANGUAGE_NEUTRAL_BYTES)
        for text in lowercased
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=(len(content) + 2 * _CHUNK_BYTES).bit_length(),
        hash_log=17,
        chain_log=17,
        search_log=2,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(texts: list[bytes], compressors: list) -> np.ndarray:
    """Return a matrix of compressed sizes, with a row per text and a column per dictionary."""
    chunk_starts = [range(0, max(len(text), 1), _CHUNK_BYTES) for text in texts]
    chunks = [
        text[start : start + _CHUNK_BYTES] + _PADDING
        for text, starts in zip(texts, chunk_starts)
        for start in starts
    ]
    sizes = np.array(
        [
            [len(compressor.compress(chunk)) for chunk in chunks]
            for compressor in compressors
        ]
    )
    return np.add.reduceat(
        sizes.T, lengths_to_offsets(list(map(len, chunk_starts)))[:-1]
    )


def _build_classifier(dictionaries: Dictionaries, min_margin: float) -> TextKernel:
    languages = pa.array([UNDETERMINED, *dictionaries])
    compressors = [_build_compressor(content) for content in dictionaries.values()]

    def classify(texts: pa.Array) -> pa.Array:
        best_idx = np.zeros(len(texts), np.int64)
        score = np.ones(len(texts))
        if len(compressors) > 1:
            sizes = _compressed_sizes(_normalize_texts(texts), compressors)
            smallest, second_smallest = np.sort(sizes, axis=1).T[:2]
            best_idx = sizes.argmin(axis=1)
            score = 1 - smallest / second_smallest
        is_valid = np.asarray(pc.match_substring_regex(texts, _LETTER_PATTERN)) & bool(
            compressors
        )
        columns = (
            languages.take((best_idx + 1) * is_valid),
            score * is_valid,
            ~is_valid | (score < min_margin),
        )
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    return classify
