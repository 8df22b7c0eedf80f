import pytest

from roster_analytics.sources import filesystem
from roster_analytics.sources.keyed_table import KeyedTable
from tests.support.tables import assert_same_rows

INITIAL_ROWS = [("a", 1), ("a", 1), ("b", 2), (None, 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "key string, value int")


@pytest.fixture
def table(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["key"], rows().schema, max_changes=3)
    table.create_if_absent(rows(*INITIAL_ROWS))
    return table


def test_replace_upserts_or_deletes_all_rows_for_key(table, rows):
    before_df = table.read()
    table.replace(
        rows(("a", 5), ("c", 6), ("c", 6)), cleared_keys=rows((None, 0), ("a", 0))
    )
    assert_same_rows(table.read(), [("a", 5), ("b", 2), ("c", 6), ("c", 6)])
    assert_same_rows(before_df, INITIAL_ROWS)


def test_read_requires_only_folder_and_key_columns(spark, table, rows):
    table.replace(rows(("a", 5)))
    assert_same_rows(KeyedTable(spark, table.folder, ["key"]).read(), table.read())
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, table.folder + "/elsewhere", ["key"]).read()


def test_create_if_absent_preserves_existing_table(table, rows):
    table.create_if_absent(rows(("z", 9)))
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_uncommitted_write_is_never_visible(table, rows, tmp_path):
    uncommitted_df = rows(("a", 5), ("b", 5)).selectExpr(
        "*", "false AS _cleared", "2L AS _write"
    )
    writer = uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(str(tmp_path / "000000002-change"))
    assert_same_rows(table.read(), INITIAL_ROWS)

    table.replace(rows(("a", 7)))
    assert_same_rows(table.read(), [("a", 7), ("b", 2), (None, 3)])


def test_changes_are_compacted_into_snapshot(table, rows):
    table.replace(rows(), cleared_keys=rows(("b", 0)))
    table.replace(rows((None, 4)))
    table.replace(rows((None, 5)))
    assert all("000000005-snapshot" in file for file in table.read().inputFiles())
    table.replace(rows(("b", 6)))
    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 6), (None, 5)])


def test_empty_change_adds_no_files(table, rows, tmp_path):
    files_before = sorted(tmp_path.rglob("*"))
    table.replace(rows(), cleared_keys=rows())
    assert sorted(tmp_path.rglob("*")) == files_before


def test_small_changes_to_large_table_avoid_full_rewrite_and_directory_listing(
    spark, tmp_path, rows, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["key"], rows().schema, max_changes=2)
    table.create_if_absent(
        spark.range(50_000).selectExpr("string(id) AS key", "hash(id) AS value")
    )
    table.replace(rows(("0", 1)), cleared_keys=rows(("1", 0)))
    table.replace(rows(("0", 2)))

    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "child_names")
        table.replace(rows(("new", 3)))
        write_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert write_dirs == {"000000001-snapshot", "000000006-summary"}

    # Corrupt the last compaction's metadata to check that reads still succeed.
    (tmp_path / "_last_fold.json").write_text("[")
    assert_same_rows(
        table.read().filter("key IN ('0', '1', 'new')"), [("0", 2), ("new", 3)]
    )
