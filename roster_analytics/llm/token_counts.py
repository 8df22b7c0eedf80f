"""Count SentencePiece tokens without encoding whole documents.

A text is split into pre-tokens at boundaries that no vocabulary piece can span, so its token count
is the sum of theirs. Each distinct pre-token in the corpus is encoded once and joined to the
per-document pre-token frequencies.

The most frequent pre-tokens would skew the join and make up most of its rows. They are broadcast
in a bounded lookup table and joined map-side, so only the long tail is shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roster_analytics.functions.numbers import floor_divide
from roster_analytics.llm.batches import iter_text_slices
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.sources.scratch import materialize

# SentencePiece writes a space as this character, and reads the character as a space.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Prepended to a pre-token so that it cannot merge with the leading space the tokenizer adds.
_SENTINEL = "\x01"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_SLICE_BYTES = 4 << 20
_MAX_COMMON_BYTES = 32
_MIN_COMMON_FREQUENCY = 3
# Rows with the same id are distinguished by a text hash, which is stable across task retries.
_DOCUMENT_KEYS = ["doc_id", "content"]


def count_tokens(
    documents: DataFrame,
    model_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    common_pre_tokens: int = 1 << 18,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (excluding BOS/EOS) for each input row.

    `model_file` must be a local SentencePiece model with identity normalization and byte fallback;
    other models are rejected. At most `common_pre_tokens` short pre-tokens are broadcast, which
    affects only performance. Null text is treated as empty. Duplicate rows, and rows with duplicate
    or null ids, each get the counts for their own text.
    """
    sc = documents.sparkSession.sparkContext
    model = sc.broadcast(Path(model_file).read_bytes())
    cuts = build_safe_split_table(SentencePieceProcessor(model_file=model_file))
    texts = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )

    def add_piece_counts(pre_tokens: DataFrame) -> DataFrame:
        return pre_tokens.mapInArrow(
            partial(_count_pieces, model), "pre_token string, pieces long"
        )

    most_frequent = (
        texts.mapInArrow(
            partial(_find_repeated_pre_tokens, cuts), "pre_token string, uses long"
        )
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(F.desc("uses"), "pre_token")
        .limit(common_pre_tokens)
    )
    common = sc.broadcast(add_piece_counts(most_frequent.select("pre_token")).toArrow())
    frequencies = texts.withColumn("content", F.xxhash64("text")).mapInArrow(
        partial(_count_pre_tokens, cuts, common),
        "doc_id long, content long, pre_token string, frequency long, subtotal long, n_bytes long",
    )
    frequencies = materialize(frequencies, "frequencies")
    subtotals = frequencies.filter(F.col("n_bytes").isNotNull())
    rare = frequencies.filter(F.col("pre_token").isNotNull())
    rare_pieces = rare.join(
        add_piece_counts(rare.select("pre_token").distinct()), "pre_token"
    ).select(
        *_DOCUMENT_KEYS,
        (F.col("frequency") * F.col("pieces")).alias("pieces"),
        F.lit(0).alias("copies"),
    )
    totals = (
        rare_pieces.union(subtotals.select(*_DOCUMENT_KEYS, "subtotal", F.lit(1)))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(floor_divide(F.sum("pieces"), F.sum("copies")).alias("n_tokens"))
    )
    return null_safe_join(subtotals, totals, _DOCUMENT_KEYS).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def build_safe_split_table(tokenizer: SentencePieceProcessor) -> np.ndarray:
    """Build a table of adjacent UTF-8 byte pairs that no vocabulary piece or character spans."""
    pieces = tokenizer.id_to_piece(list(range(len(tokenizer))))
    utf8_pieces = (piece.replace(_SPACE_MARK, " ").encode() for piece in pieces)
    byte_pairs = {pair for piece_bytes in utf8_pieces for pair in pairwise(piece_bytes)}
    cuts = np.ones((256, 256), bool)
    cuts[tuple(zip(*byte_pairs))] = False

    probe = " A\t\N{LATIN SMALL LIGATURE FI}  b\n "
    preserves_text = tokenizer.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
    has_byte_fallback = any(map(tokenizer.is_byte, range(len(tokenizer))))
    if not (preserves_text and has_byte_fallback and cuts[ord(_SENTINEL)].all()):
        raise ValueError(
            "the model must keep text as it is and spell unknown characters in bytes"
        )
    cuts[:, _CONTINUATION_BYTES] = False
    return cuts


def split_pre_tokens(
    texts: pa.Array, cuts: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all pre-tokens in order, with the source row index of each.

    Texts are split wherever `cuts` (from `build_safe_split_table`) allows, which separates words
    from punctuation and also works for scripts without spaces. Non-empty texts get a leading space,
    as in the tokenizer.
    """
    normalized = pc.replace_substring(texts, _SPACE_MARK, " ").cast(pa.string())
    prefixed = pc.if_else(
        pc.equal(normalized, ""), "", pc.binary_join_element_wise("", normalized, " ")
    )
    _, offsets, data = prefixed.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
    text_bytes = np.frombuffer(data, np.uint8, bounds[-1])
    is_start = np.ones(len(text_bytes) + 1, bool)
    is_start[1:-1] = cuts.take(text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:])
    is_start[bounds] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    pre_tokens = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), data
    )
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds)))
    return pre_tokens.dictionary_encode(), rows


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], _SLICE_BYTES)
    )


def _count_pieces(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = SentencePieceProcessor(model_proto=model.value)
    n_sentinel_pieces = len(tokenizer.encode(_SENTINEL))
    for batch in batches:
        prefixed = [
            _SENTINEL + text
            for text in batch["pre_token"].to_numpy(zero_copy_only=False)
        ]
        encoded = tokenizer.encode(prefixed, num_threads=1)
        piece_counts = pa.array(
            [len(ids) - n_sentinel_pieces for ids in encoded], pa.int64()
        )
        yield batch.append_column("pieces", piece_counts)


def _find_repeated_pre_tokens(
    cuts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield broadcast table candidates. A pre-token that is rare in every slice isn't a hot key."""
    for batch in _slice_batches(batches):
        pre_tokens, _ = split_pre_tokens(batch["text"], cuts)
        counts = np.bincount(pre_tokens.indices, minlength=len(pre_tokens.dictionary))
        is_short = (
            pc.binary_length(pre_tokens.dictionary).to_numpy() <= _MAX_COMMON_BYTES
        )
        candidates = pa.record_batch(
            {"pre_token": pre_tokens.dictionary, "uses": counts}
        )
        yield candidates.filter(is_short & (counts >= _MIN_COMMON_FREQUENCY))


def _count_pre_tokens(
    cuts: np.ndarray, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, yield a row per rare pre-token and a token subtotal for common ones."""
    for batch in _slice_batches(batches):
        pre_tokens, rows = split_pre_tokens(batch["text"], cuts)
        distinct = pre_tokens.dictionary
        indices = pre_tokens.indices.to_numpy()
        known_counts = common.value["pieces"].take(
            pc.index_in(distinct, common.value["pre_token"])
        )
        piece_counts = known_counts.fill_null(0).to_numpy()[indices]
        is_rare = piece_counts == 0
        packed_keys, frequency = np.unique(
            rows[is_rare] << 32 | indices[is_rare], return_counts=True
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(packed_keys >> 32) for name in _DOCUMENT_KEYS
                },
                "pre_token": distinct.take(packed_keys & 0xFFFFFFFF),
                "frequency": frequency,
                "subtotal": pa.nulls(len(packed_keys), pa.int64()),
                "n_bytes": pa.nulls(len(packed_keys), pa.int64()),
            }
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _DOCUMENT_KEYS},
                "pre_token": pa.nulls(len(batch), pa.string()),
                "frequency": pa.nulls(len(batch), pa.int64()),
                "subtotal": np.bincount(rows, piece_counts, len(batch)).astype(
                    np.int64
                ),
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            }
        )
