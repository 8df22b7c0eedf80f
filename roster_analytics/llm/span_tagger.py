"""Span tagging with a conditional random field (CRF) over word-shape features.

A token is a run of letters and digits, or one other character. Its features are its shape, its
length, whether whitespace precedes it and, for words frequent in the training data, the word
itself. A token's label depends on the features of three neighbours on either side. Labels use BIO
encoding: 0 is outside any span, 2k + 1 begins a span of kind k, and 2k + 2 continues it.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roster_analytics.llm import crf
from roster_analytics.llm.batches import (
    CharacterLookupTable,
    to_code_points,
    lengths_to_offsets,
    run_start_mask,
)

# (kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]

_NEIGHBOURS = 3
_WINDOW = 2 * _NEIGHBOURS + 1
_MIN_WORD_FREQUENCY = 5
# Longer lines are split into chains to bound the decoding steps. Features still cross the splits.
_MAX_CHAIN_LENGTH = 512
_SPACE, _LINE_BREAK, _WORD, _SYMBOL = range(4)


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF tagger. `weights` is indexed by window position, feature and label."""

    kinds: tuple[str, ...]
    words: frozenset[str]
    features: dict[tuple, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        spans: Sequence[Iterable[Span]],
        penalty: float = 0.02,
        iterations: int = 80,
    ) -> "SpanTagger":
        """Train on fully annotated texts. Each token is labelled by the span it starts in."""
        tokens = _Tokens(texts, build_character_class_table())
        kinds = tuple(
            sorted({kind for text_spans in spans for kind, _, _ in text_spans})
        )
        labels = np.zeros(len(tokens.rows), np.int64)
        for offset, length, text_spans in zip(tokens.origins, map(len, texts), spans):
            for kind, *bounds in text_spans:
                first, stop = np.searchsorted(
                    tokens.starts, offset + np.clip(bounds, 0, length)
                )
                labels[first:stop] = (
                    2 * kinds.index(kind) + 1 + (np.arange(first, stop) > first)
                )

        counts = Counter(
            tokens.spellings[index].lstrip().lower() for index in tokens.numbers
        )
        vocab = frozenset(
            word
            for word in counts
            if counts[word] >= _MIN_WORD_FREQUENCY and word.isalpha()
        )
        shapes, windows = tokens.shape_windows(vocab)
        feature_keys = dict.fromkeys(
            key for shape in shapes for key in _extract_features(*shape)
        )
        features = {key: index for index, key in enumerate(feature_keys)}
        feature_matrix = _build_feature_matrix(shapes, features)
        n_labels = 2 * len(kinds) + 1

        def compute_weight_gradient(emission_gradient: np.ndarray) -> np.ndarray:
            columns = np.ascontiguousarray(emission_gradient.T)
            sums = [
                [np.bincount(ids, column, len(shapes)) for column in columns]
                for ids in windows
            ]
            return (np.array(sums) @ feature_matrix).transpose(0, 2, 1)

        weights, transitions = crf.fit(
            lambda weights: _compute_emissions(feature_matrix @ weights, windows),
            compute_weight_gradient,
            (_WINDOW, len(features), n_labels),
            labels,
            tokens.chain_lengths,
            penalty=penalty,
            iterations=iterations,
        )
        return cls(
            kinds,
            vocab,
            features,
            _quantize_weights(weights),
            _quantize_weights(transitions),
        )

    def find(
        self, texts: Sequence[str], classes: CharacterLookupTable
    ) -> list[list[Span]]:
        """Return each text's spans in order. `classes` comes from `build_character_class_table`."""
        tokens = _Tokens(texts, classes)
        shapes, windows = tokens.shape_windows(self.words)
        emissions = _compute_emissions(
            _build_feature_matrix(shapes, self.features) @ self.weights, windows
        )
        labels = crf.viterbi(emissions, self.transitions, tokens.chain_lengths)

        kind_ids = (labels - 1) // 2
        is_start = run_start_mask(kind_ids) | tokens.begins_line | (labels % 2 == 1)
        first_idx = np.flatnonzero(is_start)
        last_idx = np.append(first_idx[1:], len(labels))[: len(first_idx)] - 1
        spans = [[] for _ in texts]
        for first, last in zip(
            first_idx[kind_ids[first_idx] >= 0], last_idx[kind_ids[first_idx] >= 0]
        ):
            offset = tokens.origins[row := tokens.rows[first]]
            start = int(tokens.starts[first] - offset)
            end = int(tokens.ends[last] - offset)
            spans[row].append((self.kinds[kind_ids[first]], start, end))
        return spans


def build_character_class_table() -> CharacterLookupTable:
    """Build the character class table for tokenization. Reuse it for the lifetime of a task."""

    def classify(character: str) -> int:
        if character.isspace():
            return _LINE_BREAK if character == "\n" else _SPACE
        return _WORD if character.isalnum() else _SYMBOL

    return CharacterLookupTable(classify, np.uint8)


class _Tokens:
    """A tokenized batch. Offsets refer to the concatenated texts, each preceded by a newline."""

    def __init__(self, texts: Sequence[str], classify: CharacterLookupTable):
        joined = "\n".join(["", *texts, ""])
        classes = classify(to_code_points(joined))
        in_token = classes >= _WORD
        is_boundary = run_start_mask(classes) | (classes == _SYMBOL)
        self.starts = np.flatnonzero(is_boundary & in_token)
        self.ends = np.flatnonzero(is_boundary[1:] & in_token[:-1]) + 1
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.rows = np.arange(len(texts)).repeat(
            np.diff(self.starts.searchsorted(self.origins))
        )

        begins_line = np.zeros(len(self.starts) + 1, bool)
        begins_line[
            self.starts.searchsorted(np.flatnonzero(classes == _LINE_BREAK))
        ] = True
        self.begins_line = begins_line[:-1]
        line_starts = np.flatnonzero(begins_line)
        line_pos = np.arange(len(self.starts)) - np.repeat(
            line_starts[:-1], np.diff(line_starts)
        )
        self.chain_lengths = np.diff(
            np.flatnonzero(line_pos % _MAX_CHAIN_LENGTH == 0), append=len(line_pos)
        )

        # Including leading whitespace makes tokens contiguous, so Arrow can read them zero-copy.
        data = joined.encode()
        char_byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        token_offsets = np.append(0, char_byte_offsets[self.ends])
        buffers = pa.py_buffer(token_offsets), pa.py_buffer(data)
        encoded = pa.LargeStringArray.from_buffers(
            len(self.ends), *buffers
        ).dictionary_encode()
        self.spellings = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.numbers = encoded.indices.to_numpy()

    def shape_windows(
        self, vocab: frozenset[str]
    ) -> tuple[list[tuple], list[np.ndarray]]:
        """Return the distinct shapes and, per window position, a shape id for each token."""
        shapes = {(False, "edge", 0, ""): 0}
        shape_ids = [
            shapes.setdefault(_token_shape(token, vocab), len(shapes))
            for token in self.spellings
        ]
        positions = np.arange(len(self.rows)) + self.rows * _NEIGHBOURS
        padded = np.zeros(
            len(self.rows) + (len(self.origins) + 1) * _NEIGHBOURS, np.int64
        )
        padded[positions + _NEIGHBOURS] = np.array(shape_ids, np.int64)[self.numbers]
        return list(shapes), [
            padded[shift:].take(positions) for shift in range(_WINDOW)
        ]


def _token_shape(token: str, vocab: frozenset[str]) -> tuple[bool, str, int, str]:
    """Return the token's leading-whitespace flag, form, length bucket, and word if known."""
    word = token.lstrip()
    after_space = len(word) < len(token)
    if word.isalpha():
        form = (
            "lower"
            if word.islower()
            else "title" if word.istitle() else "other letters"
        )
        word = word.lower()
        return after_space, form, len(word) > 1, word if word in vocab else ""
    if word.isdigit():
        return after_space, "digits", min(len(word), 20), ""
    if word.isalnum():
        return after_space, "mixed", min(len(word).bit_length(), 5), ""
    return after_space, "symbol", 1, word if word.isascii() else ""


def _extract_features(
    after_space: bool, form: str, length: int, word: str
) -> list[tuple]:
    base_features = [("form", form, after_space), ("length", form, length)]
    return (
        base_features + [("word", word), ("word", word, form, after_space)]
        if word
        else base_features
    )


def _build_feature_matrix(
    shapes: list[tuple], features: dict[tuple, int]
) -> np.ndarray:
    """Build a binary indicator matrix with one row per shape and one column per feature."""
    matrix = np.zeros((len(shapes), len(features)), np.float32)
    for row, shape in enumerate(shapes):
        matrix[
            row, [features[key] for key in _extract_features(*shape) if key in features]
        ] = 1
    return matrix


def _compute_emissions(
    shape_scores: np.ndarray, windows: list[np.ndarray]
) -> np.ndarray:
    emissions = shape_scores[0].take(windows[0], axis=0)
    for scores, shape_ids in zip(shape_scores[1:], windows[1:]):
        emissions += scores.take(shape_ids, axis=0)
    return emissions


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Round weights to multiples of 1/64 so that float32 sums are exact in any order."""
    return (np.round(weights * 64) / 64).astype(np.float32)
