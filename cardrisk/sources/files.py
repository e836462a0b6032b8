"""Small-file I/O and directory listings on any file system in the cluster's Hadoop configuration."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape the glob metacharacters in `path`."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `folder` that match `pattern`."""
    fs, hadoop_path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def _get_fs_without_checksums(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Resolve `path`, using the raw file system for local files.

    Hadoop stores a local file's checksum in a sidecar file, and the two cannot be replaced atomically.
    """
    fs, hadoop_path = resolve(spark, path)
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_without_checksums(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_without_checksums(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write or replace a small file by renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    (fs, source), (_, target) = _get_fs_without_checksums(spark, temp_path), resolve(
        spark, path
    )
    if not fs.rename(source, target):
        # Some file systems need an explicit overwrite option to rename onto an existing file.
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            fs.getUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(source, target, rename_options)
