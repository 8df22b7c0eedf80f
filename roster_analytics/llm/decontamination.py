"""Benchmark decontamination using approximate string matching with a q-gram filter.

By the q-gram lemma, an excerpt of m characters and a text within k edits of it share at least
m + 1 - q * (k + 1) q-grams, which lie on at most k + 1 adjacent diagonals (Rasmussen, Stoye and
Myers, 2006). Only diagonal bands with that many hits are aligned, so the filter has no false
negatives. Documents are searched map-side; only matches are shuffled.
"""

import unicodedata
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_analytics.llm.batches import (
    CharacterLookupTable,
    TextKernel,
    apply_text_kernel,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_text_slices,
)
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.sources.scratch import materialize

MATCH_SCHEMA = (
    "doc_id long, item_id long, passage long, start long, end long, edits long"
)
BLOCK_CHARS = 4 << 20

_BLANK, _BETWEEN_TEXTS = ord(" "), 0
_REGION_DIAGONALS = 16
_DIAGONAL_BITS = 40
_WINDOW_CHARS = 1 << 18
_MAX_HITS = 1 << 21
_SCREENED_AT_ONCE, _ALIGNED_AT_ONCE = 1024, 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# An alignment cell packs its path's end diagonal into these low bits and its end row above them.
_BAND_BITS = 12
# Keywords in Unicode character names that identify scripts written without spaces between words.
_UNSPACED_SCRIPTS = {
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
}


@dataclass(frozen=True)
class MatchRule:
    """Matching thresholds that define a benchmark leak.

    Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space. A
    text leaks an item if it contains any excerpt of at least `passage_chars` characters, at any
    offset, within `edit_rate` edits per character (rounded down). Shorter items are matched in
    full, and items under `min_chars` must match exactly on word boundaries. In scripts without
    spaces, such as Chinese, a word may end at any character.

    Only excerpts shorter than twice `passage_chars` need checking, because at least one half of
    any longer match also matches.
    """

    edit_rate: float = 0.1
    passage_chars: int = 80
    min_chars: int = 32
    q: int = 8

    def __post_init__(self):
        lengths = np.arange(
            min(self.min_chars, self.passage_chars), 2 * self.passage_chars
        )
        if (self.shared_grams(lengths) < 1).any():
            raise ValueError(
                "the q-gram lemma needs a smaller q, fewer edits or longer passages"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each passage length."""
        return np.floor(np.round(lengths * self.edit_rate, 9)).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match must share for each passage length."""
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document row and matching benchmark passage; see `MATCH_SCHEMA`.

    `benchmark` must have `item_id` and `text` columns. Items are split into overlapping passages:
    passage n (zero-based) matches if a matching excerpt starts in the item's nth span of
    `passage_chars` characters. `start` and `end` are code point offsets into the original text for
    the match with the fewest `edits`, with ties going to the longest and then the earliest. Null
    and empty texts never match, and items are deduplicated. Items with no letters or digits are
    skipped, and a warning reports their count.

    The benchmark is indexed in blocks of about `block_chars` characters to limit broadcast size.
    Each block requires one pass over the documents.
    """
    sc = documents.sparkSession.sparkContext
    texts = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    )

    def search_block(items: DataFrame) -> DataFrame:
        items_bc = sc.broadcast(items.toArrow())
        matches = materialize(
            texts.mapInArrow(partial(_search_partition, items_bc, rule), MATCH_SCHEMA),
            "leaks",
        )
        items_bc.unpersist()
        return matches

    blocks = _split_benchmark(benchmark, block_chars)
    return reduce(lambda acc, df: acc.union(df), map(search_block, blocks))


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    **kwargs,
) -> DataFrame:
    """Add or replace `contaminated`, `n_items`, `n_passages` and `fewest_edits` (null if clean).

    Rows with the same ID, including a null ID, get the same result.
    """
    passage_key = F.struct("item_id", "passage")
    aggregations = {
        "n_items": F.count_distinct(F.struct("item_id")),
        "n_passages": F.count_distinct(passage_key),
        "fewest_edits": F.min("edits"),
    }
    leak_stats = (
        find_leaks(documents, benchmark, doc_id, text, **kwargs)
        .groupBy(F.col("doc_id").alias(doc_id))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return null_safe_join(
        documents.drop(*aggregations), leak_stats, [doc_id], "left"
    ).withColumns(
        {
            "contaminated": F.col("n_items").isNotNull(),
            "n_items": F.zeroifnull("n_items"),
            "n_passages": F.zeroifnull("n_passages"),
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop rows that `find_leaks` would match, checking each row's own text regardless of its ID.

    The first benchmark block is applied as a filter on the scan, with no shuffle. Any remaining
    blocks materialize the digests of their contaminated rows, which a single anti join removes.
    """
    first_block, *remaining_blocks = _split_benchmark(benchmark, block_chars)
    if remaining_blocks:
        digest = F.sha2(F.to_json(F.struct(doc_id, text)), 256)
        matched_dfs = (
            documents.filter(_contains_leak(text, items, rule))
            for items in remaining_blocks
        )
        digest_dfs = (
            materialize(df.select(digest.alias("digest")), "leaks")
            for df in matched_dfs
        )
        leak_digests = reduce(lambda acc, df: acc.union(df), digest_dfs)
        documents = documents.join(
            leak_digests, digest == leak_digests["digest"], "left_anti"
        )
    return documents.filter(~_contains_leak(text, first_block, rule))


def _split_benchmark(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    skipped_count = F.count_if(~F.col("text").rlike(r"[\p{L}\p{N}]"))
    total_chars, num_skipped = items.select(
        F.zeroifnull(F.sum(F.length("text"))), skipped_count
    ).first()
    if num_skipped:
        warnings.warn(
            f"benchmark items without a letter or digit, not searched: {num_skipped}"
        )
    num_blocks = total_chars // block_chars + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return [items.filter(block_id == i) for i in range(num_blocks)]


def _contains_leak(text: str, items: DataFrame, rule: MatchRule) -> Column:
    items_bc = items.sparkSession.sparkContext.broadcast(items.toArrow())
    return apply_text_kernel(
        text, partial(_build_leak_detector, items_bc, rule), "boolean"
    )


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else _BLANK


def _is_word_character(character: str) -> bool:
    """Return whether a normalized character is alphanumeric and not from an unspaced script."""
    name = unicodedata.name(character, "").replace("-", " ")
    return character.isalnum() and _UNSPACED_SCRIPTS.isdisjoint(name.split())


def _normalize_texts(
    texts: list[str], gap: int, fold: CharacterLookupTable
) -> tuple[np.ndarray, ...]:
    """Normalize texts into one code point array, with `gap` non-matching sentinels around each.

    Also returns each character's position and each text's start offset, both measured before
    spaces are collapsed.
    """
    padding = " " * gap
    characters = fold(to_code_points(padding.join(["", *texts, ""])))
    keep_mask = run_start_mask(characters) | (characters != _BLANK)
    starts = lengths_to_offsets([len(text) + gap for text in texts]) + gap
    gap_positions = concat_ranges(starts - gap, np.full(len(starts), gap))
    characters[gap_positions], keep_mask[gap_positions] = _BETWEEN_TEXTS, True
    positions = np.flatnonzero(keep_mask)
    return characters.take(positions), positions, starts


def _hash_qgrams(characters: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(characters) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += characters[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _apply_in_chunks(
    func: Callable, regions: np.ndarray, chunk_size: int
) -> np.ndarray:
    chunks = np.split(regions, range(chunk_size, len(regions), chunk_size))
    return np.concatenate([func(chunk) for chunk in chunks])


class _ShortPassageIndex:
    """Index of short passages for exact whole-word matching, keyed by length and hash."""

    def __init__(self, passages: dict[int, np.ndarray]):
        self.joins = CharacterLookupTable(_is_word_character, bool)
        self.by_length = {}
        for length in set(map(len, passages.values())):
            passage_ids = np.array(
                [
                    passage_id
                    for passage_id, text in passages.items()
                    if len(text) == length
                ]
            )
            texts = np.stack([passages[passage_id] for passage_id in passage_ids])
            hashes = _hash_qgrams(texts.ravel(), length)[::length]
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], passage_ids[order], texts[order]

    def matches(self, characters: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of (passage, start, end, edits) rows covering all matches."""
        if not self.by_length:
            return
        is_word_char = self.joins(characters)
        is_boundary = np.pad(~(is_word_char[:-1] & is_word_char[1:]), 1)
        hashes = np.zeros(len(characters) + 1, np.uint32)
        for length in range(1, max(self.by_length) + 1):
            hashes = (hashes[:-1] + characters[length - 1 :]) * _HASH_MULTIPLIER
            if length not in self.by_length:
                continue
            passage_hashes, passage_ids, texts = self.by_length[length]
            start = np.flatnonzero(is_boundary[:-length] & is_boundary[length:])
            low, high = (
                np.searchsorted(passage_hashes, hashes[start], side)
                for side in ("left", "right")
            )
            entry, start = concat_ranges(low, high - low), np.repeat(start, high - low)
            for offset in range(length):
                is_equal = characters[start + offset] == texts[entry, offset]
                entry, start = entry[is_equal], start[is_equal]
            yield np.column_stack(
                [passage_ids[entry], start, start + length, np.zeros_like(start)]
            )


class _PassageIndex:
    """Inverted index from q-gram hashes to their positions in benchmark passages."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        fold = CharacterLookupTable(_normalize_character, np.uint32)
        stride = rule.passage_chars
        # The appended space collapses with any trailing space, so the slice strips both.
        texts = [
            _normalize_texts([text + " "], 1, fold)[0][1:-2]
            for text in items["text"].to_pylist()
        ]
        item_lengths = np.array([len(text) for text in texts], np.int64)
        passage_counts = np.where(
            item_lengths >= rule.min_chars,
            np.maximum(item_lengths // stride, 1),
            item_lengths > 0,
        )
        item_indices = np.repeat(np.arange(len(texts)), passage_counts)
        self.q = rule.q
        self.short_q = rule.q // 2 + 1
        self.stride = stride
        self.item_ids = (
            items["item_id"].take(pa.array(item_indices, pa.int64())).combine_chunks()
        )
        self.numbers = concat_ranges(np.zeros_like(passage_counts), passage_counts)
        self.starts = (
            lengths_to_offsets(item_lengths)[item_indices] + self.numbers * stride
        )
        self.characters = np.concatenate([np.empty(0, np.uint32), *texts])
        # A passage spans up to three strides, to cover every excerpt starting in the first one.
        remaining = item_lengths[item_indices] - self.numbers * stride
        self.lengths = np.minimum(remaining, 3 * stride)
        self.shortest = np.minimum(remaining, stride)
        self.edits = rule.edits(np.minimum(remaining, 2 * stride - 1))
        self.margin = int(self.edits.max(initial=0))
        # Minimum excerpt length that allows each edit count.
        self.affording = np.searchsorted(
            rule.edits(np.arange(2 * stride)), range(self.margin + 1)
        )
        min_shared = rule.shared_grams(np.arange(stride, 2 * stride)).min()
        self.shared_grams = np.where(
            remaining > stride, min_shared, rule.shared_grams(self.shortest)
        )
        # Upper bound on region length, so no region can span two texts separated by this gap.
        self.reach = min(int(item_lengths.max(initial=0)), 4 * stride) + 2 * self.margin
        self.reach += _REGION_DIAGONALS

        short_passages = np.flatnonzero(item_lengths[item_indices] < rule.min_chars)
        self.short = _ShortPassageIndex(
            {passage: texts[item_indices[passage]] for passage in short_passages}
        )

        # Index each q-gram once, under the last passage that contains it.
        gram_counts = np.where(remaining < 2 * stride, remaining - rule.q + 1, stride)
        gram_counts[short_passages] = 0
        positions = concat_ranges(self.starts, gram_counts)
        hashes = _hash_qgrams(self.characters, rule.q)[positions]
        passage = np.repeat(np.arange(len(item_indices)), gram_counts)
        # Adding a text position to a posting packs the hit's passage and diagonal into one integer.
        postings = (passage << _DIAGONAL_BITS) - (positions - self.starts[passage])
        slot_bits = min(len(hashes).bit_length() + 3, 23)
        self.shift = np.uint32(32 - slot_bits)
        slot_sizes = np.bincount(hashes >> self.shift, minlength=1 << slot_bits)
        self.postings = postings[np.argsort(hashes)]
        self.slot_starts = lengths_to_offsets(slot_sizes).astype(np.int32)
        self.slot_filled = slot_sizes > 0

    def regions(self, characters: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return candidate regions with a band that meets the q-gram threshold in this window.

        Each region is encoded as one integer holding its passage and first diagonal.
        """
        slots = (
            _hash_qgrams(characters[start : stop + self.reach], self.q) >> self.shift
        )
        positions = np.flatnonzero(self.slot_filled.take(slots))
        posting_starts = self.slot_starts.take(slots := slots.take(positions))
        counts = self.slot_starts.take(slots + 1) - posting_starts
        if counts.sum(dtype=np.int64) > _MAX_HITS and stop - start > self.reach:
            middle = (start + stop) // 2
            halves = self.regions(characters, start, middle), self.regions(
                characters, middle, stop
            )
            return np.concatenate(halves)

        hits = self.postings[concat_ranges(posting_starts, counts)] + np.repeat(
            positions + start, counts
        )
        # Also count each hit for the item's two preceding passages, which overlap this one.
        passage_number = self.numbers[hits >> _DIAGONAL_BITS]
        step = (1 << _DIAGONAL_BITS) + self.stride
        hits = np.concatenate(
            [hits, *(hits[passage_number >= lag] - lag * step for lag in (1, 2))]
        )
        hits.sort()
        # Each sorted hit starts a band, which qualifies if its last required hit is no more
        # diagonals away than the edit budget allows.
        passage = hits >> _DIAGONAL_BITS
        last_idx = np.arange(len(hits)) + self.shared_grams[passage] - 1
        is_candidate = (last_idx < len(hits)) & (
            hits.take(last_idx, mode="clip") - hits <= self.edits[passage]
        )
        regions = hits[is_candidate] // _REGION_DIAGONALS * _REGION_DIAGONALS
        return regions[run_start_mask(regions)]

    def screen(self, characters: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Keep regions whose band has an excerpt that also meets the q-gram bound for `short_q`.

        A few consecutive common words can pass the first filter but fall well below this bound.
        """
        passage, diagonal = np.divmod(regions, 1 << _DIAGONAL_BITS)
        num_rows = self.lengths.max(initial=self.q)
        band_width = _REGION_DIAGONALS + 2 * self.margin
        offsets = np.arange(num_rows + band_width)[:, None]
        text = characters.take(diagonal - self.margin + offsets, mode="clip")
        pattern = self.characters.take(
            self.starts[passage] + offsets[:num_rows], mode="clip"
        )
        gram_hits = np.zeros((num_rows - self.short_q + 1, len(regions)), bool)
        for band_offset in range(band_width):
            is_equal = text[band_offset : band_offset + num_rows] == pattern
            gram_hits |= reduce(
                np.logical_and,
                (is_equal[n : n + len(gram_hits)] for n in range(self.short_q)),
            )

        prefix_sums = np.cumulative_sum(
            gram_hits, axis=0, dtype=np.int32, include_initial=True
        )
        is_candidate = np.zeros(len(regions), bool)
        for edits, min_length in enumerate(self.affording):
            width = min(max(min_length, self.stride) - self.short_q + 1, len(gram_hits))
            max_shared = (prefix_sums[width:] - prefix_sums[:-width]).max(axis=0)
            threshold = (
                np.maximum(self.shortest[passage], min_length)
                + 1
                - self.short_q * (edits + 1)
            )
            is_candidate |= (max_shared >= threshold) & (edits <= self.edits[passage])
        return regions[is_candidate]

    def align(self, characters: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Return a (passage, start, end, edits) row for each region that contains a match.

        Each cell in a region's band stores the furthest point reachable from it with the current
        edit count (Ukkonen, 1985), so one table covers excerpts of every offset and length.
        """
        passage, diagonal = np.divmod(regions, 1 << _DIAGONAL_BITS)
        band_start = diagonal - self.margin
        lengths = self.lengths[passage, None, None]
        rows = np.arange(lengths.max(initial=0) + 1, dtype=np.int32)
        band = np.arange(_REGION_DIAGONALS + 2 * self.margin, dtype=np.int32)[:, None]
        text = characters.take(
            band_start[:, None] + np.arange(len(rows) + len(band) - 1), mode="clip"
        )
        pattern = self.characters.take(
            self.starts[passage, None, None] + rows, mode="clip"
        )
        is_mismatch = (sliding_window_view(text, len(rows), axis=1) != pattern) | (
            rows >= lengths
        )
        # Furthest row each path reaches along matching characters, without another edit.
        stop_rows = np.where(is_mismatch, rows, rows[-1])
        stop_rows = np.minimum.accumulate(stop_rows[..., ::-1], axis=2)[..., ::-1]
        cells = stop_rows << _BAND_BITS | band
        results = [np.empty((0, 4), np.int64)]

        for edits, min_length in enumerate(self.affording):
            ends = cells[..., : self.stride]
            match_lengths = (ends >> _BAND_BITS) - rows[: self.stride]
            is_match = match_lengths >= np.maximum(
                self.shortest[passage, None, None], min_length
            )
            has_match = is_match.any(axis=(1, 2))
            region, band_offset, row = np.unravel_index(
                np.flatnonzero(is_match), is_match.shape
            )
            start = band_start[region] + band_offset + row
            end = band_start[region] + np.add(
                *np.divmod(ends[is_match], 1 << _BAND_BITS)
            )
            order = np.lexsort([start, start - end, region])
            matches = np.column_stack(
                [passage[region], start, end, np.full_like(end, edits)]
            )
            results.append(matches[order[run_start_mask(region[order])]])

            if not (active := ~has_match & (edits < self.edits[passage])).any():
                break
            passage = passage[active]
            band_start = band_start[active]
            stop_rows = stop_rows[active]
            cells = cells[active]
            # Extend each path by one edit: a substitution, deletion or insertion.
            next_row = cells[..., 1:] * (rows[:-1] < self.lengths[passage, None, None])
            cells[:, :-1] = np.maximum(cells[:, :-1], cells[:, 1:])
            np.maximum(cells[..., :-1], next_row, out=cells[..., :-1])
            np.maximum(cells[:, 1:, :-1], next_row[:, :-1], out=cells[:, 1:, :-1])
            cells = cells.take(
                stop_rows + np.arange(0, cells.size, len(rows)).reshape(-1, *band.shape)
            )
        return np.concatenate(results)

    def matches(self, characters: np.ndarray) -> np.ndarray:
        """Return (passage, start, end, edits) rows for all matches, possibly with duplicates."""
        window_starts = range(self.reach, len(characters), _WINDOW_CHARS)
        candidates = [
            self.regions(characters, start, start + _WINDOW_CHARS)
            for start in window_starts
        ]
        regions = np.concatenate(candidates)
        regions = _apply_in_chunks(
            partial(self.screen, characters), regions, _SCREENED_AT_ONCE
        )
        aligned = _apply_in_chunks(
            partial(self.align, characters), regions, _ALIGNED_AT_ONCE
        )
        return np.concatenate([aligned, *self.short.matches(characters)])


def _locate_passages(
    index: _PassageIndex, fold: CharacterLookupTable, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return (row, passage, start, end, edits) arrays for the best match per text and passage."""
    characters, positions, starts = _normalize_texts(
        texts.to_pylist(), index.reach, fold
    )
    passage, start, end, edits = index.matches(characters).T
    row = np.searchsorted(starts, positions[(start + end) // 2], side="right") - 1
    pair_key = row * len(index.lengths) + passage
    order = np.lexsort([start, start - end, edits, pair_key])
    best = order[run_start_mask(pair_key[order])]

    text_start = starts[row]
    text_length = starts[row + 1] - starts[row] - index.reach
    start = np.maximum(positions[start] - text_start, 0)
    end = np.minimum(positions[end - 1] + 1 - text_start, text_length)
    return row[best], passage[best], start[best], end[best], edits[best]


def _build_leak_detector(items: Broadcast, rule: MatchRule) -> TextKernel:
    locate = partial(
        _locate_passages,
        _PassageIndex(items.value, rule),
        CharacterLookupTable(_normalize_character, np.uint32),
    )
    return lambda texts: pa.array(
        np.bincount(locate(texts)[0], minlength=len(texts)) > 0
    )


def _search_partition(
    items: Broadcast, rule: MatchRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = _PassageIndex(items.value, rule)
    fold = CharacterLookupTable(_normalize_character, np.uint32)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            texts = batch["text"][row_slice].fill_null("")
            row, passage, start, end, edits = _locate_passages(index, fold, texts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(row),
                    "item_id": index.item_ids.take(passage),
                    "passage": index.numbers[passage],
                    "start": start,
                    "end": end,
                    "edits": edits,
                }
            )
