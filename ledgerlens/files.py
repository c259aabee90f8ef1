"""Small files and folders in whatever file system a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or a folder with what it holds."""
    files, located = _located(spark, path)
    files.delete(located, True)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    files, located = _located(spark, folder)
    return [s.getPath().getName() for s in files.listStatus(located)] if files.exists(located) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    files, located = _located(spark, path)
    stream = files.open(located)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that doesn't exist yet; readers see all of it or nothing."""
    files, located = _located(spark, path)
    _, draft = _located(spark, f"{path}.draft")
    stream = files.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if files.exists(located) or not files.rename(draft, located):
        files.delete(draft, False)
        raise FileExistsError(path)
