"""PII detection and redaction, using regexes for fixed formats and a trained tagger for others."""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_analytics.llm.batches import TextKernel, apply_text_kernel, iter_text_slices
from roster_analytics.llm.pii_patterns import (
    PATTERN_KINDS,
    passes_luhn,
    find_pattern_spans,
)
from roster_analytics.llm.span_tagger import (
    Span,
    SpanTagger,
    build_character_class_table,
)

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"

_SPAN = pa.struct(
    dict(kind=pa.string(), start=pa.int64(), end=pa.int64(), by_pattern=pa.bool_())
)
_CHUNK_CHARS = 1 << 18
_OVERLAP_CHARS = 1 << 12


def train_tagger(
    labelled: DataFrame, *, max_rows: int = 5000, max_chars: int = 2000, **settings
) -> SpanTagger:
    """Train a tagger on rows of `text` and `spans`, an array of (`kind`, `start`, `end`) structs.

    Up to `max_rows` distinct rows are sampled by hash from those with at most `max_chars`
    characters, so label sentences or paragraphs rather than whole documents. Null texts and spans
    with a null field are ignored, and null `spans` is treated as empty. Training data without any
    spans produces a tagger that detects nothing. `settings` are passed to `SpanTagger.fit`.
    """
    sample = (
        labelled.select("text", "spans")
        .filter(F.length("text") <= max_chars)
        .distinct()
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_rows)
        .toArrow()
    )
    non_null_spans = (
        filter(None, spans or ()) for spans in sample["spans"].to_pylist()
    )
    span_tuples = (
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in non_null_spans
    )
    valid_spans = [
        [span for span in spans if None not in span] for spans in span_tuples
    ]
    return SpanTagger.fit(sample["text"].to_pylist(), valid_spans, **settings)


def find_personal_data(
    documents: DataFrame, tagger: SpanTagger, text: str = "text"
) -> DataFrame:
    """Add or replace a `spans` column with the PII found in each full text; see `SPANS_TYPE`.

    All matches from `find_pattern_spans` are included and marked `by_pattern`. Tagger spans are
    added unless they overlap a pattern match, and tagged cards must also pass the Luhn check.
    Offsets are in code points, and `end` is exclusive. Spans are sorted by kind (`PATTERN_KINDS`
    first, the rest by name), then by start. A null or empty text has no spans.
    """

    def build_kernel() -> TextKernel:
        find_spans = _build_span_finder(tagger)
        return lambda texts: pa.array(find_spans(texts), pa.list_(_SPAN))

    return documents.withColumn(
        "spans", apply_text_kernel(text, build_kernel, SPANS_TYPE)
    )


def redact_personal_data(
    documents: DataFrame, tagger: SpanTagger, text: str = "text"
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Spans are detected as in `find_personal_data`. Overlapping spans are merged and use the kind of
    the first. Null texts remain null.
    """

    def build_kernel() -> TextKernel:
        find_spans = _build_span_finder(tagger)
        return lambda texts: pa.array(
            map(_redact_text, texts, find_spans(texts)), pa.string()
        )

    return documents.withColumn(
        text, F.coalesce(apply_text_kernel(text, build_kernel, "string"), text)
    )


def _build_span_finder(tagger: SpanTagger) -> Callable[[pa.Array], list[list[tuple]]]:
    tag = partial(tagger.find, classes=build_character_class_table())
    kinds = [*PATTERN_KINDS, *tagger.kinds]

    def find_spans(texts: pa.Array) -> list[list[tuple]]:
        strings = texts.to_pylist()
        tagger_spans = [[] for _ in strings]
        chunks = [
            (row, *chunk)
            for row, text in enumerate(strings)
            for chunk in _iter_overlapping_chunks(text)
        ]
        chunk_texts = [chunk for *_, chunk in chunks]
        for batch in iter_text_slices(pa.array(chunk_texts)):
            for (row, offset, owned_range, chunk), spans in zip(
                chunks[batch], tag(chunk_texts[batch])
            ):
                tagger_spans[row] += [
                    (kind, offset + start, offset + end)
                    for kind, start, end in spans
                    if offset + start in owned_range
                    and (kind != "card" or passes_luhn(chunk[start:end]))
                ]

        match_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        pattern_spans = (
            find_pattern_spans(text) if may_match else []
            for text, may_match in zip(strings, match_mask)
        )
        return [
            sorted(
                _merge_spans(*span_lists),
                key=lambda span: (kinds.index(span[0]), span[1]),
            )
            for span_lists in zip(pattern_spans, tagger_spans)
        ]

    return find_spans


def _iter_overlapping_chunks(text: str) -> Iterator[tuple[int, range, str]]:
    """Yield overlapping chunks of bounded size as (offset, owned range, chunk text).

    Each span belongs to the one chunk whose owned range contains its start.
    """
    for start in range(0, max(len(text), 1), _CHUNK_CHARS):
        offset = max(start - _OVERLAP_CHARS, 0)
        stop = start + _CHUNK_CHARS
        yield offset, range(start, stop), text[offset : stop + _OVERLAP_CHARS]


def _merge_spans(
    pattern_spans: list[Span], tagger_spans: list[Span]
) -> Iterator[tuple]:
    yield from ((*span, True) for span in pattern_spans)
    intervals = sorted(span[1:] for span in pattern_spans)
    running_max_end = list(accumulate((end for _, end in intervals), max, initial=0))
    for kind, start, end in tagger_spans:
        if running_max_end[bisect_left(intervals, (end,))] <= start:
            yield kind, start, end, False


def _redact_text(original: pa.Scalar, spans: list[tuple]) -> str | None:
    """Return the redacted text, or None if it has no spans to avoid sending it back to the JVM."""
    if not spans:
        return None
    text, parts, cursor = original.as_py(), [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
