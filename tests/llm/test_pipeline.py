import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from roster_analytics.sources.scratch import materialize
from tests.llm.corpus import generate_language_text, write_corpus


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    def make_text(seed, num_words=200):
        return generate_language_text("ab"[seed % 2], seed, num_words)

    benchmark_text = make_text(101, 30)
    texts = {doc_id: make_text(doc_id) for doc_id in range(20)}
    texts |= {
        20: "12345",
        22: f"{make_text(2)} more",
        23: f"{make_text(23)} {benchmark_text}",
    }
    # The email address is synthetic.
    texts[24] = f"{make_text(24)} a@b.org"
    rows = [
        (doc_id, text, "ab"[doc_id % 2], "source", len(text))
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(0, benchmark_text)])

    docs_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = [
            row.doc_id
            for row in docs_df.join(output_df, "doc_id", "left_anti").collect()
        ]
        docs_df = output_df
    assert dropped_ids == {
        "language_id": [20],
        "near_dedup": [22],
        "decontamination": [23],
        "pii": [],
    }
    expected = {doc_id: texts[doc_id] for doc_id in range(20)} | {
        24: f"{make_text(24)} [EMAIL]"
    }
    assert {row.doc_id: row.text for row in docs_df.collect()} == expected
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    plan_df = corpus_pipeline.run(spark, data_dir)
    assert sorted(row.doc_id for row in plan_df.collect()) == list(expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_nulls_duplicates_and_column_collisions(
    spark, odd_corpus_dir, name
):
    docs_df = spark.createDataFrame(
        pq.read_table(f"{odd_corpus_dir}/documents.parquet")
    )
    null_id_df = docs_df.selectExpr(
        "CAST(NULL AS long)", "text", "lang", "source", "n_chars"
    ).limit(9)
    colliding_columns = [
        "score",
        "rejected",
        "kept",
        "component_id",
        "spans",
        "n_tokens",
        "bucket",
    ]
    docs_df = (
        docs_df.union(docs_df)
        .union(null_id_df)
        .selectExpr("*", *(f"'mine' AS {c}" for c in colliding_columns))
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus_dir)
    rows = result_df.collect()
    assert rows
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert {row[column] for row in rows for column in colliding_columns} == {"mine"}


def test_empty_corpus_returns_empty_plan(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
