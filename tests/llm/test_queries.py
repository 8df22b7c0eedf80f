import threading

import pytest

from roster_analytics.cli import build_parser, run_job
from roster_analytics.llm import queries
from tests.llm.corpus import run_reference_sql, write_corpus
from tests.support.tables import assert_same_rows, read_stored_rows


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "near_duplicates", "warc_round_trip"]
)
def test_job_matches_reference_sql(spark, corpus_dir, name):
    actual = queries.JOBS[name](spark, corpus_dir).toArrow()
    expected = run_reference_sql(name, corpus_dir)
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_batches_include_all_words_and_one_end_token_per_document(spark, corpus_dir):
    expected = [
        (row["doc_id"], len((row["text"] or "").encode().split()) + 1)
        for row in read_stored_rows(corpus_dir, "documents")
    ]
    plan_df = queries.length_batches(spark, corpus_dir)
    assert_same_rows(plan_df.groupBy("doc_id").sum("n_tokens"), expected)


@pytest.mark.parametrize("name", queries.JOBS)
def test_empty_tables_return_empty_results(spark, tmp_path, name):
    assert queries.JOBS[name](spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("name", queries.JOBS)
def test_null_value_rows_are_preserved_except_in_vector_search(spark, tmp_path, name):
    data_dir = write_corpus(
        tmp_path, **dict.fromkeys(queries.CORPUS_SCHEMAS, [(0,), (1,)])
    )
    assert (
        len(queries.JOBS[name](spark, data_dir).collect())
        == (name != "nearest_vectors") * 2
    )


@pytest.mark.parametrize("name", ["near_duplicates", "warc_round_trip"])
def test_lost_shuffle_output_is_recomputed(spark, sample_dir, name):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = threading.Event()

    def simulate_executor_loss():
        # Spark aborts a stage after four failed attempts.
        for _ in range(3):
            if not finished.wait(0.6):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    failure_thread = threading.Thread(target=simulate_executor_loss)
    failure_thread.start()
    try:
        actual = queries.JOBS[name](spark, sample_dir).toArrow()
    finally:
        finished.set()
        failure_thread.join()
    assert_same_rows(actual, run_reference_sql(name, sample_dir))


def test_cli_preserves_job_output_files(spark, small_dir, tmp_path):
    parser = build_parser({"corpus": list(queries.JOBS.values())})
    args = parser.parse_args(["warc_round_trip", small_dir, f"--output={tmp_path}"])
    assert run_job(spark, args).count() == len(read_stored_rows(small_dir, "pages"))
    assert list(tmp_path.glob("*.warc.gz"))
