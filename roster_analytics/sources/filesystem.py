"""Helpers for marker files and listings on any file system that Spark can access."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def count_row_groups(spark: SparkSession, location: str) -> int:
    """Return a Parquet file's row group count, which is its maximum read parallelism."""
    _, path = _resolve(spark, location)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _resolve(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode(errors="replace")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    fs, path = _resolve(spark, location)
    temp_path = path.suffix(".draft")
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def write_hint_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small file in place. This is not atomic, so readers must tolerate an empty file."""
    fs, path = _resolve(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating parent folders as needed. The target must not exist."""
    fs, src = _resolve(spark, source)
    _, dst = _resolve(spark, target)
    if fs.exists(dst) or not (fs.mkdirs(dst.getParent()) and fs.rename(src, dst)):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def draft_folder(spark: SparkSession, location: str) -> Iterator[Callable[[], None]]:
    """Create a new folder and delete it on exit, unless the yielded callback is called."""
    fs, path = _create_folder(spark, location)
    with ExitStack() as cleanup:
        cleanup.callback(fs.delete, path, True)
        yield cleanup.pop_all


def create_temp_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new folder that is deleted when the Spark application exits."""
    location = join(parent, name)
    fs, path = _create_folder(spark, location)
    fs.deleteOnExit(path)
    return location


def _create_folder(spark: SparkSession, location: str):
    fs, path = _resolve(spark, location)
    if fs.exists(path) or not fs.mkdirs(path):
        raise OSError(f"could not create {location} as a new folder")
    return fs, path
