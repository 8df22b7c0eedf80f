"""Executor-side file I/O for formats that Spark has no writer for.

Tasks open files through Arrow's file systems, which support mounted folders, HDFS, S3 and GCS.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from roster_analytics.sources import filesystem

_MANIFEST = "_manifest"


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified output path. The folder must be empty to prevent overwrites."""
    if filesystem.child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return filesystem.qualify_path(spark, folder)


def commit_files(file_metadata: DataFrame, folder: str) -> DataFrame:
    """Run the write job and save the resulting file metadata as the folder's manifest."""
    file_metadata.write.parquet(filesystem.join(folder, _MANIFEST, "files"))
    return read_manifest(file_metadata.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest, which is committed only after all of its files are written."""
    manifest_path = filesystem.join(folder, _MANIFEST, "files")
    if not filesystem.exists(spark, filesystem.join(manifest_path, "_SUCCESS")):
        raise FileNotFoundError(f"{folder} holds no finished write")
    return spark.read.parquet(manifest_path)


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file inside a task and rename it to `name` on success.

    Each task attempt writes its own hidden temporary file, so failed or retried attempts leave no
    partial or duplicate output, provided that the task's row order is deterministic.
    """
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{TaskContext.get().taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading inside a task, decompressing `.gz` files."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_stream(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
