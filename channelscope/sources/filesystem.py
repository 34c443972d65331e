"""File operations not available in the DataFrame API, using the session's Hadoop client."""

from __future__ import annotations

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from channelscope.errors import StorageError


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, matching how Spark reports file paths."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def from_uri(uri: str) -> str:
    """Convert a percent-encoded file URI to the format returned by ``qualify_path``."""
    return unquote(uri).replace(":///", ":/", 1)


def is_addressable(spark: SparkSession, location: str) -> bool:
    """Return whether the session has a file system for the location, which may come from another tool's metadata."""
    try:
        _resolve_hadoop_path(spark, location)
    except (Py4JJavaError, PySparkException):
        return False
    return True


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isDirectory(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, location: str, text: str, temp_location: str
) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(spark, temp_location)
    write_text(spark, temp_location, text)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise StorageError(
            f"could not create {location}; is another job writing there?"
        )


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a uniquely named folder that this process created."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


def remove_owned_folder_at_exit(spark: SparkSession, folder: str) -> None:
    """Like ``remove_owned_folder``, but defer deletion until the application exits."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(path)
