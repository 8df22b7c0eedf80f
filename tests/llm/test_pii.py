"""All names, addresses, numbers and secrets in these tests are synthetic."""

import hashlib
import re
import time
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roster_analytics.llm import crf, pii
from roster_analytics.llm.pii import (
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from roster_analytics.llm.pii_examples import (
    LABELLED_SCHEMA,
    generate_labelled_examples,
)
from roster_analytics.llm.pii_patterns import find_pattern_spans
from roster_analytics.llm.queries import personal_data
from tests.llm.corpus import make_documents_df, generate_text, make_texts_df
from tests.support.tables import read_stored_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(
            pattern, text if kind != "email" or "@" in text else ""
        ):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_labelled_examples(spark))


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (0é", "a@b.c", "255", "256", "1.2", "4242", "42424242"]
        )
    )
)
def test_linear_time_patterns_match_reference_patterns(parts):
    assert find_pattern_spans("".join(parts)) == list(
        find_reference_spans("".join(parts))
    )


def test_repeated_characters_are_scanned_in_linear_time():
    start_time = time.process_time()
    run_length = 300_000
    for text in (
        "a" * run_length + "@",
        "1" * run_length,
        "0" * run_length + "1.2.3.4",
        "+1" + " " * run_length,
    ):
        find_pattern_spans(text)
    assert time.process_time() - start_time < 5


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    emissions = rng.normal(size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    best_tags = []
    marginals = np.zeros((16, 3))
    transition_counts = np.zeros((3, 3))
    for tokens in np.split(np.arange(16), lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        scores = emissions[tokens, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        best_tags += paths[scores.argmax()].tolist()
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[tokens, path] += probability
            for pair in pairwise(path):
                transition_counts[pair] += probability
    assert crf.viterbi(emissions, transitions, lengths).tolist() == best_tags
    actual = crf.expected_counts(emissions, transitions, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_held_out_span_precision_and_recall(spark, tagger):
    held_out_df = generate_labelled_examples(spark, rows=800, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(held_out_df, tagger).collect()
    expected = {(row.text, *span) for row in rows for span in row.truth}
    predicted = {(row.text, *span[:3]) for row in rows for span in row.spans}
    assert len(predicted & expected) >= 0.94 * max(len(predicted), len(expected))


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    cases = {
        "ask Dr. Jane Roe about it": "ask Dr. [PERSON] about it",
        "write to jane at example dot com today": "write to [EMAIL] today",
        "ring (202) 555-0100 or +1 202 555 0101": "ring [PHONE] or [PHONE]",
        'set token = "9f86d081884c7d659a2feaa0c55ad015" first': 'set token = "[SECRET]" first',
        "pay 4111111111111111 10.0.0.1 now": "pay [CARD] [IP] now",
        "parcel 4111111111111112 is late": "parcel 4111111111111112 is late",
        "\N{ROCKET} 10.0.0.1@example.com!": "\N{ROCKET} [EMAIL]!",
    }
    clean_texts = [
        "On 2024-05-17, Version 3.1 Cost $1,200.50",
        "Word " * 200,
        "at " * 200,
        "",
        None,
    ]
    cases |= {text: text for text in clean_texts}
    redacted_df = redact_personal_data(make_texts_df(spark, cases), tagger).orderBy(
        "doc_id"
    )
    assert [row.text for row in redacted_df.collect()] == list(cases.values())


def test_long_text_is_fully_scanned_across_chunks(spark, tagger):
    prefix = generate_text(0, 50_000)[: pii._CHUNK_CHARS - 5]
    text = f"{prefix} (202) 555-0100 {generate_text(1, 250_000)} 202-555-0101"
    df = make_documents_df(spark, [(None, text)] * 2, spans="mine")
    for row in find_personal_data(df, tagger).collect():
        matches = [text[span.start : span.end] for span in row.spans]
        assert matches == ["(202) 555-0100", "202-555-0101"]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", None), ("c", [(None, 0, 1), None])]]
)
def test_training_without_labelled_spans_falls_back_to_patterns(spark, rows):
    tagger = train_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))
    result_df = find_personal_data(make_texts_df(spark, ["Dr. Roe 1.2.3.4"]), tagger)
    assert result_df.first().spans == [("ip", 8, 15, True)]


def test_job_reports_all_pattern_matches_without_flagging_prose(spark, corpus_dir):
    rows_by_id = {row.doc_id: row for row in personal_data(spark, corpus_dir).collect()}
    for document in read_stored_rows(corpus_dir, "documents"):
        text, row = document["text"] or "", rows_by_id.pop(document["doc_id"])
        spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in PATTERNS
        ]
        assert set(spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", text) or not row.spans
    assert not rows_by_id
