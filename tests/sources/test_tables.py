import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from roster_analytics.sources.tables import read_for_decoding
from tests.support.tables import get_executed_plan


@pytest.mark.parametrize(
    ("files", "files_per_row_group", "shuffled"),
    [(20, 1, True), (200, 200, True), (200, 10, False)],
)
def test_repartitions_documents_only_if_scan_leaves_cores_idle(
    spark, tmp_path, monkeypatch, files, files_per_row_group, shuffled
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    source_dir = tmp_path / "with space"
    source_dir.mkdir()
    contents = [random.Random(seed).randbytes(100_000) for seed in range(files)]
    table = pa.table({"file_id": range(files), "file_bytes": contents})
    pq.write_table(
        table, source_dir / "workbooks.parquet", row_group_size=files_per_row_group
    )

    partition_ids_df = read_for_decoding(spark, str(source_dir), "workbooks").select(
        F.spark_partition_id()
    )
    assert ("Exchange" in get_executed_plan(partition_ids_df)) == shuffled
    assert len(set(partition_ids_df.collect())) > 1
