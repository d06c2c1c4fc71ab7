"""File utilities for any file system that Spark can access."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

# File names that Spark treats as metadata or in-progress copies.
_HIDDEN_NAME = r"(?s)_[^=]*|\..*|.*\._COPYING_"


class SkippedFile(NamedTuple):
    """A file that Spark's readers skip, with its modification time in epoch milliseconds."""

    path: str
    modified: int
    is_hidden: bool


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise FileNotFoundError if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    return path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_parquet_dataset(spark: SparkSession, path: str) -> bool:
    """Return whether a path ends in `.parquet` or is a directory containing `.parquet` files."""
    return path.rstrip("/").endswith(".parquet") or matches(
        spark, f"{escape_glob(path)}/*.parquet"
    )


def unread_files(spark: SparkSession, path: str) -> Iterator[SkippedFile]:
    """Yield the files at or under a path that are empty, hidden or inside a hidden directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def walk(directory, in_hidden_dir: bool) -> Iterator[SkippedFile]:
        for entry in fs.listStatus(directory):
            entry_path = entry.getPath()
            is_hidden = in_hidden_dir or bool(
                re.fullmatch(_HIDDEN_NAME, entry_path.getName())
            )
            if entry.isDirectory():
                yield from walk(entry_path, is_hidden)
            elif is_hidden or not entry.getLen():
                yield SkippedFile(
                    entry_path.toString(), entry.getModificationTime(), is_hidden
                )

    return walk(hadoop_path, False)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, source = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        source, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"could not rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
