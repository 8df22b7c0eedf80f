import zlib

import pytest

from roster_analytics.llm.language import (
    drop_unidentified,
    identify_language,
    train_dictionaries,
)
from roster_analytics.llm.queries import document_languages
from tests.llm.corpus import (
    make_documents_df,
    generate_language_text,
    generate_text,
    make_texts_df,
    write_corpus,
)
from tests.support.tables import assert_same_rows, read_stored_rows


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["bb"] * 30 + ["aa"] * 20
    rows = [
        (i, generate_language_text(lang, i, 200), lang)
        for i, lang in enumerate(languages)
    ]
    rows += [(None, "no label", None), (90, None, "cc"), (91, "123", "cc"), rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_dictionaries(labelled, dictionary_bytes=7000)


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 50),
            "hidden" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else "seen",
        )
        for doc_id in range(30)
    ]
    result_df = document_languages(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(result_df.select("lang_pred", "score").distinct(), [("seen", 1.0)])


def test_training_ignores_partitioning_and_invalid_rows(labelled, dictionaries):
    assert list(dictionaries) == ["bb", "aa"]
    assert (
        train_dictionaries(labelled.repartition(5), dictionary_bytes=7000)
        == dictionaries
    )


def test_prediction_uses_full_text_and_rejects_low_margins(spark, dictionaries):
    mixed_text = generate_language_text("bb", 1, 3000) + generate_language_text(
        "aa", 2, 300_000
    )
    texts = [
        mixed_text,
        generate_language_text("bb", 3, 40).upper(),
        "q",
        None,
        "",
        "12 + 3!",
    ]
    rows = (
        identify_language(make_texts_df(spark, texts), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == ["aa", "bb", "bb", "und", "und", "und"]
    assert [row.rejected for row in rows] == [False, False, True, True, True, True]
    assert [row.score for row in rows[2:]] == [0, 0, 0, 0]


def test_handles_column_collisions_duplicates_and_no_dictionaries(spark, dictionaries):
    rows = [(None, generate_language_text("aa", 4, 50))] * 2 + [(1, "")]
    df = make_documents_df(spark, rows, score="mine")
    assert dict(identify_language(df, dictionaries).dtypes)["score"] == "double"
    assert_same_rows(drop_unidentified(df, dictionaries), df.filter("doc_id IS NULL"))
    assert_same_rows(
        identify_language(df, {}).select("lang_pred").distinct(), [("und",)]
    )
