"""Encode texts to token ids with the `tokenizers` library, caching repeated words."""

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roster_analytics.llm.batches import split_words

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MAX_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_BATCH = 256
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LATIN_LETTERS}]+[{_TRAILING_PUNCTUATION}]?$"
_PROBE_TEXT = " It's  one\ttest,\n\nof 12 words: é (x)\r\n"
_PROBE_WORDS = [
    (_LATIN_LETTERS, ""),
    ("camelCase", ""),
    *(("Éclair", mark) for mark in _TRAILING_PUNCTUATION),
]


class TextEncoder:
    """Encodes texts without special tokens, truncation or padding, appending `end_id` to each.

    Two fast paths are enabled when probe inputs show that the tokenizer supports them. If it
    encodes whitespace-separated words independently, each distinct word is encoded once and stored
    in a size-bounded cache. If it also folds case and normalizes Latin letters individually, a
    plain word is split into a lowercase stem and trailing punctuation, and the stem is passed
    directly to the model.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._encode(_PROBE_TEXT) == sum(
            map(self._encode, _PROBE_TEXT.split()), []
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

        self._tokenize = self._tokenizer.model.tokenize
        self._spellings = [
            self._prepared(chr(code_point)) for code_point in range(0x100)
        ]
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        has_plain_added_token = any(
            set(content) <= set(_LATIN_LETTERS + _TRAILING_PUNCTUATION)
            for content in added_tokens
        )
        self._knows_plain_words = not has_plain_added_token and all(
            self._encode_stem(stem.lower()) + self._encode(suffix)
            == self._encode(stem + suffix)
            for stem, suffix in _PROBE_WORDS
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if self._by_word:
            words, rows = split_words(texts)
            id_lists = self._ids_of_words(words.dictionary.cast(pa.string())).take(
                words.indices
            )
        else:
            rows = np.arange(len(texts))
            encoded = map(self._encode, texts.to_pylist())
            id_lists = pa.concat_arrays(
                [pa.array([ids], _TOKEN_IDS_TYPE) for ids in encoded]
            )
        bounds = id_lists.offsets.to_numpy()[
            np.searchsorted(rows, np.arange(len(texts) + 1))
        ]
        return (
            np.insert(id_lists.flatten().to_numpy(), bounds[1:], self._end_id),
            np.diff(bounds) + 1,
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _prepared(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to `text`."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        return text

    def _encode_stem(self, stem: str) -> list[int]:
        return [token.id for token in self._tokenize(stem.translate(self._spellings))]

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        return (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
            & self._knows_plain_words
        )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids, splitting only plain words into stem and punctuation."""
        lowercased = pc.ascii_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION))
        stems = pc.if_else(self._are_plain(words), lowercased, words)
        has_suffix = pc.less(pc.binary_length(stems), pc.binary_length(words))
        suffixes = pc.if_else(has_suffix, pc.utf8_slice_codeunits(words, -1), "")
        parts = pa.concat_arrays([stems, suffixes]).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = self._look_up(parts.dictionary).take(interleaved_indices)
        return pa.ListArray.from_arrays(ids.offsets[::2], ids.values)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > _MAX_REMEMBERED_BYTES:
            # Evict the newest cache entries, since frequent words tend to appear early.
            n_retained = len(self._words) * 3 // 4
            self._words, self._word_ids = (
                self._words[:n_retained],
                self._word_ids[:n_retained],
            )
        # Hash the slice's words and probe with the cached ones to keep the hash table small.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        flagged = zip(
            misses.to_numpy(zero_copy_only=False), self._are_plain(misses).tolist()
        )
        ids = (
            self._encode_stem(word) if is_plain else self._encode(word)
            for word, is_plain in flagged
        )
        encoded = [
            pa.array(batch, _TOKEN_IDS_TYPE) for batch in batched(ids, _WORDS_PER_BATCH)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        return self._word_ids.take(cache_indices)
