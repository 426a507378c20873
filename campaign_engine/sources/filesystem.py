"""Helpers for marker files and listings on any Hadoop file system (HDFS, object store, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under `folder`, or an empty list if it does not exist."""
    return [status.getPath().getName() for status in _list_status(spark, folder)]


def count_names(spark: SparkSession, folder: str) -> int:
    """Count the entries in `folder`, avoiding the per-entry JVM calls that `list_names` makes."""
    return len(_list_status(spark, folder))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder to `new_path`, which must not already exist."""
    fs, src_path = _resolve(spark, path)
    _, dst_path = _resolve(spark, new_path)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a new small file. Fails if the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders this application created."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Schedule a folder this application created for deletion when the application exits."""
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, for libraries unaware of Spark's defaults."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _list_status(spark: SparkSession, folder: str):
    fs, hadoop_path = _resolve(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
