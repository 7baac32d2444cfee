"""Hadoop FileSystem helpers for any file system or object store Spark can access. PySpark has no public equivalent."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of existing paths that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists at this exact path, without a directory listing."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    """Check whether an existing path is a directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small new file by writing and renaming a temporary file, so readers never see a partial write."""
    file_system, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
