"""Store intermediate tables in the cluster's shared folder so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from roster_analytics.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may lack one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="roster-analytics-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique subfolder of the shared folder, deleted when the Spark application exits."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    return filesystem.create_temp_folder(spark, get_shared_folder(spark), name)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, or a new scratch folder for temporary output."""
    return str(output_dir) if output_dir else create_scratch_folder(spark, "output")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back.

    This truncates its lineage, avoids rescanning its sources for each consumer, and gives the
    optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, prefix)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
