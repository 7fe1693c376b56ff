"""Path and small-file utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, resolving relative paths against the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise a descriptive ``FileNotFoundError`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found at {path}")


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within one file system. Fail if the destination exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path):
        raise FileExistsError(f"{new_path} exists already")
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Cannot rename {path} to {new_path}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    parent_dir, _, name = path.rpartition("/")
    temp_path = join_path(parent_dir, f".{name}.{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def track_created_path(path: str) -> None:
    """Record that the current run created this file or directory."""
    _made_in_this_run.add(path)


def remove_if_own(spark: SparkSession, path: str) -> None:
    """Delete a file or directory only if the current run created it."""
    if path in _made_in_this_run:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        _made_in_this_run.discard(path)
