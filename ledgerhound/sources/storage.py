"""Filesystem operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work with any path that Spark can read.
"""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, glob_path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, src), (_, dst) = resolve(spark, source), resolve(spark, target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"Cannot move {source} to {target}")


def move_and_replace(
    spark: SparkSession, source: str, pattern: str, target: str, replaced: str
) -> int:
    """Move the entries of ``source`` that match a glob pattern into ``target``; return the number replaced.

    Existing entries with the same name are first backed up to ``replaced``. The filesystem is resolved only once,
    because the lookup is far more expensive than a move.
    """
    fs, glob_path = resolve(spark, f"{escape_glob(source)}/{pattern}")
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    replaced_count = 0

    def rename(src, dst) -> None:
        if not fs.rename(src, dst):
            raise OSError(f"Cannot move {src} to {dst}")

    for status in fs.globStatus(glob_path) or []:
        source_path = status.getPath()
        name = source_path.getName()
        target_path = to_hadoop_path(f"{target}/{name}")
        if fs.exists(target_path):
            if not replaced_count:
                fs.mkdirs(to_hadoop_path(replaced))
            rename(target_path, to_hadoop_path(f"{replaced}/{name}"))
            replaced_count += 1
        rename(source_path, target_path)
    return replaced_count


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that Arrow filesystems accept."""
    fs, hadoop_path = resolve(spark, path)
    return re.sub(
        r"^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def get_arrow_filesystem(spark: SparkSession, folder: str) -> FileSystem:
    """Return an Arrow filesystem rooted at ``folder``, which can be serialized to Python tasks for file I/O."""
    arrow_fs, root = FileSystem.from_uri(arrow_uri(spark, folder))
    return SubTreeFileSystem(root, arrow_fs)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
