import pytest
from pyspark.sql import functions as F

from roster_analytics.sources import filesystem, publishing
from roster_analytics.sources.publishing import Publisher, run_key
from tests.support.tables import assert_same_rows, read_stored_rows


def test_publish_overwrites_previous_output_and_writes_profile(spark, tmp_path):
    publisher = Publisher(spark, tmp_path)
    publisher.publish("numbers", spark.range(100))
    df = spark.range(7).select(F.lit("é").alias("body"), F.lit("x" * 999).alias("nama"))
    assert_same_rows(publisher.publish("numbers", df), df)
    assert publisher.profile("numbers") == {
        "run_key": None,
        "row_count": 7,
        "schema": {"body": "string", "nama": "string"},
        "preview": [{"body": "<2 bytes>", "nama": "x" * 999}] * 5,
    }


def test_publish_refuses_to_overwrite_table_it_did_not_create(spark, tmp_path):
    (tmp_path / "workbooks.parquet").write_text("input")
    with pytest.raises(FileExistsError):
        Publisher(spark, tmp_path).publish("workbooks", spark.range(1))
    assert (tmp_path / "workbooks.parquet").read_text() == "input"


def test_table_is_reused_only_when_run_key_matches(spark, tmp_path):
    Publisher(spark, tmp_path, "monday").publish("numbers", spark.range(1))
    assert (
        Publisher(spark, tmp_path, "monday").publish("numbers", spark.range(2)).count()
        == 1
    )
    assert (
        Publisher(spark, tmp_path, "tuesday").publish("numbers", spark.range(3)).count()
        == 3
    )


def test_partial_write_is_unreadable_and_can_be_retried(spark, tmp_path):
    publisher = Publisher(spark, tmp_path, "monday")
    failing_df = spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        publisher.publish("numbers", failing_df)
    with pytest.raises(FileNotFoundError):
        publisher.read("numbers")
    assert publisher.publish("numbers", spark.range(8)).count() == 8


def test_run_key_changes_with_input_files_and_settings(spark, tmp_path):
    (tmp_path / "one").write_text("a")
    initial_key = run_key(spark, [str(tmp_path)], "0.3")
    assert run_key(spark, [str(tmp_path)], "0.3") == initial_key
    assert run_key(spark, [str(tmp_path)], "0.4") != initial_key
    (tmp_path / "one").write_text("ab")
    assert run_key(spark, [str(tmp_path)], "0.3") != initial_key


def test_failed_write_preserves_previous_table_and_profile(spark, tmp_path):
    publisher = Publisher(spark, tmp_path)
    publisher.publish("numbers", spark.range(3))
    profile = publisher.profile("numbers")
    failing_df = spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        publisher.publish("numbers", failing_df)
    assert sorted(row["id"] for row in read_stored_rows(tmp_path, "numbers")) == [
        0,
        1,
        2,
    ]
    assert publisher.profile("numbers") == profile


@pytest.mark.parametrize(
    ("stop_at", "rows_until"), [("_superseded", 3), ("numbers.parquet", 5)]
)
def test_interrupted_swap_keeps_table_readable_and_completes_on_retry(
    spark, tmp_path, monkeypatch, stop_at, rows_until
):
    def failing_move(spark, source, target, original=filesystem.move):
        if stop_at in target.removeprefix(str(tmp_path)):
            raise InterruptedError
        original(spark, source, target)

    Publisher(spark, tmp_path, "monday").publish("numbers", spark.range(3))
    publisher = Publisher(spark, tmp_path, "tuesday")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move", failing_move)
        publisher.publish("numbers", spark.range(5))
    assert publisher.read("numbers").count() == rows_until
    assert publisher.profile("numbers")["row_count"] == rows_until

    publisher.publish("numbers", spark.range(99))
    assert len(read_stored_rows(tmp_path, "numbers")) == 5


@pytest.mark.parametrize(("rows", "tasks"), [(0, 1), (3, 1), (100, 4)])
def test_preview_does_not_rescan_table(spark, tmp_path, monkeypatch, rows, tasks):
    monkeypatch.setattr(
        publishing, "_preview", lambda _: pytest.fail("the table was read back")
    )
    df = spark.range(rows, numPartitions=tasks).selectExpr(
        "nullif(id div 2, 0) AS half"
    )
    publisher = Publisher(spark, tmp_path)
    assert_same_rows(publisher.publish("halves", df), df)
    assert publisher.row_count("halves") == rows
    expected = [{"half": half} for half in (None, None, 1, 1, 2)]
    assert publisher.profile("halves")["preview"] == expected[:rows]


@pytest.mark.parametrize("least", [23, 50])
def test_preview_is_complete_when_first_partition_has_too_few_rows(
    spark, tmp_path, least
):
    publisher = Publisher(spark, tmp_path)
    publisher.publish(
        "numbers", spark.range(100, numPartitions=4).filter(F.col("id") >= least)
    )
    preview_ids = {row["id"] for row in publisher.profile("numbers")["preview"]}
    assert len(preview_ids) == 5 and min(preview_ids) >= least


def test_table_is_republished_when_schema_changes(spark, tmp_path):
    publisher = Publisher(spark, tmp_path, "monday")
    publisher.publish("numbers", spark.range(2))
    wider_df = spark.range(2).withColumn("in a list", F.array(F.struct("id")))
    publisher.publish("numbers", wider_df)
    assert sorted(publisher.read("numbers").collect()) == wider_df.collect()
