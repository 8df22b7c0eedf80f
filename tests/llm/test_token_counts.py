import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from roster_analytics.llm.queries import token_counts
from roster_analytics.llm.token_counts import (
    count_tokens,
    build_safe_split_table,
    split_pre_tokens,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_texts_df
from tests.support.tables import assert_same_rows, read_stored_rows


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return str(tokenizer_dir / "piece_bpe_32k.model")


def reference_token_counts(model_file, rows):
    encode = SentencePieceProcessor(model_file=model_file).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("common_pre_tokens", [0, 20, 1 << 18])
def test_counts_match_reference_tokenizer(spark, model_file, common_pre_tokens):
    rng = random.Random(0)
    parts = [*"  \n\t\r▁.1é日\N{ROCKET}\x00", "the", "ing", " " * 17, ";\r", "<s>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)),
    ]
    result_df = count_tokens(
        make_texts_df(spark, texts), model_file, common_pre_tokens=common_pre_tokens
    )
    assert_same_rows(result_df, reference_token_counts(model_file, enumerate(texts)))


def test_counts_match_reference_for_random_vocabulary_sequences(spark, model_file):
    tokenizer = SentencePieceProcessor(model_file=model_file)
    rng = random.Random(1)
    pieces = tokenizer.id_to_piece(list(range(len(tokenizer)))) * 3
    rng.shuffle(pieces)
    texts = ["".join(pieces[start : start + 20]) for start in range(0, len(pieces), 20)]
    result_df = count_tokens(make_texts_df(spark, texts), model_file)
    assert_same_rows(result_df, reference_token_counts(model_file, enumerate(texts)))


def test_punctuation_and_unspaced_scripts_split_into_short_pre_tokens(model_file):
    split_table = build_safe_split_table(SentencePieceProcessor(model_file=model_file))
    prose_tokens, _ = split_pre_tokens(pa.array(["one, two.\nThree"]), split_table)
    assert prose_tokens.to_pylist() == [" one", ",", " two", ".", "\n", "Three"]
    unspaced_tokens, _ = split_pre_tokens(
        pa.array(["日本語のテキスト。" * 10_000]), split_table
    )
    assert max(map(len, unspaced_tokens.dictionary.to_pylist())) < 10


def test_job_flags_long_documents(spark, corpus_dir, model_file):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(corpus_dir, "documents")
    ]
    expected = [
        (*row, row[-1] > 4096) for row in reference_token_counts(model_file, rows)
    ]
    assert_same_rows(token_counts(spark, corpus_dir), expected)
    assert {row[-1] for row in expected} == {False, True}


@pytest.mark.parametrize("common_pre_tokens", [0, 1 << 18])
def test_rows_with_null_or_duplicate_ids_are_counted_separately(
    spark, model_file, common_pre_tokens
):
    rows = [
        (None, "a"),
        (None, "a"),
        (None, "b c"),
        (1, "a b"),
        (1, None),
        *[(2, "a qzx")] * 3,
    ]
    df = make_documents_df(spark, rows, pieces=7, n_tokens=7, content=7)
    result_df = count_tokens(df, model_file, common_pre_tokens=common_pre_tokens)
    assert_same_rows(result_df, reference_token_counts(model_file, rows))
