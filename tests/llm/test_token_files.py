import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roster_analytics.llm import range_coder, text_encoder
from roster_analytics.llm.queries import token_file_round_trip
from roster_analytics.llm.text_encoder import TextEncoder
from roster_analytics.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_texts_df,
)
from tests.support.tables import assert_same_rows, read_stored_rows


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / "word_bpe_49k.json")


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def bits_per_id(ids):
    block = range_coder.encode(ids)
    assert np.array_equal(range_coder.decode(block), ids)
    return 8 * len(block) / len(ids)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, range_coder.MAX_ID)), st.integers(1, 30)
)
def test_range_coder_round_trip(ids, repeats):
    block = range_coder.encode(np.array(ids * repeats, np.int64))
    assert range_coder.decode(block).tolist() == ids * repeats


def test_each_context_order_improves_compression():
    rng, num_rows = np.random.default_rng(0), 100_000
    first, second = rng.integers(64, size=(2, num_rows))
    assert bits_per_id(rng.integers(200_000, size=num_rows)) < 45
    assert bits_per_id(first) < 6.3
    assert bits_per_id(rng.geometric(0.5, num_rows)) < 2.4
    assert bits_per_id(np.column_stack([first, first + 64]).ravel()) < 4
    # The third ID is determined by the previous two together, but by neither alone.
    assert (
        bits_per_id(
            np.column_stack([first, second + 64, (first ^ second) + 128]).ravel()
        )
        < 6
    )
    assert bits_per_id(np.zeros(num_rows, np.int64)) < 0.2


def test_rejects_out_of_range_ids():
    with pytest.raises(ValueError):
        range_coder.encode(np.array([range_coder.MAX_ID + 1]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(text_encoder, "_MAX_REMEMBERED_BYTES", 20_000)
    encode = TextEncoder((tokenizer_dir / name).read_text(), end_id=1)
    for seed in range(4):
        latin_text = generate_text(
            seed, 900, "".join(map(chr, range(0x130))) + "abAB" * 200 + ".,'" * 30
        )
        texts = [
            text or ""
            for text in (*EDGE_CASE_TEXTS[seed:-1], latin_text, generate_text(0, 50))
        ]
        ids, lengths = encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])]
        assert actual == reference_token_ids(tokenizer_dir / name, texts)


def test_round_trip_orders_documents_across_blocks_and_files(
    spark, tmp_path, tokenizer_file
):
    rows = [
        (None, "first"),
        *[(-5, "twice")] * 2,
        *((n * 7, generate_text(n, n)) for n in range(60)),
    ]
    df = make_documents_df(spark, rows[::-1], start="mine", tie="mine")
    options = dict(end_id=1, shards=4, block_ids=300)
    assert write_token_files(df, str(tmp_path), tokenizer_file, **options).count() == 4
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.ids for row in actual] == reference_token_ids(
        tokenizer_file, [text for _, text in rows]
    )


def test_job_matches_reference_tokenizer(spark, corpus_dir, tokenizer_file):
    documents = read_stored_rows(corpus_dir, "documents")
    texts = dict(sorted((row["doc_id"], row["text"]) for row in documents))
    expected, start = [], 0
    for doc_id, ids in zip(texts, reference_token_ids(tokenizer_file, texts.values())):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(token_file_round_trip(spark, corpus_dir), expected)


# These files are corrupted on purpose.
@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-1],
        lambda data: b"",
        lambda data: data[:-9] + b"x" + data[-8:],
    ],
    ids=["shortened", "emptied", "altered"],
)
def test_rejects_corrupt_files(spark, tmp_path, tokenizer_file, damage):
    write_token_files(
        make_texts_df(spark, [generate_text(0, 99)]),
        str(tmp_path),
        tokenizer_file,
        end_id=1,
    )
    (file,) = tmp_path.glob("*.ids")
    file.write_bytes(damage(file.read_bytes()))
    with pytest.raises(Exception, match="damaged block|that the manifest lists"):
        read_token_files(spark, str(tmp_path)).collect()


def test_reading_incomplete_output_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
