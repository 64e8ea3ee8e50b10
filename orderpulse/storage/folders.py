"""Folder utilities for any Hadoop-compatible file system.

Output is committed by renaming a completed staging folder, so the file system must support atomic renames,
as it must for Structured Streaming checkpoints. Nothing is ever overwritten, and only folders created by this
process are ever deleted.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_created_here: set[str] = set()
_committed_here: set[str] = set()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, path = _open(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _open(spark, location)
    return fs.exists(path)


def escape_glob(location: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def create_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create an empty, uniquely named folder under ``parent``."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _open(spark, folder)
    fs.mkdirs(path)
    _created_here.add(folder)
    return folder


@contextmanager
def staged(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path and commit it as ``parent/name`` when the block succeeds."""
    target_path = f"{parent}/{name}"
    staging_folder = create_unique_folder(spark, parent, "_staging")
    try:
        yield f"{staging_folder}/output"
        fs, source_path = _open(spark, f"{staging_folder}/output")
        if exists(spark, target_path) or not fs.rename(
            source_path, _open(spark, target_path)[1]
        ):
            raise OSError(
                f"could not commit {target_path}; is another job writing to the same place?"
            )
        _created_here.add(target_path)
        _committed_here.add(target_path)
    finally:
        remove_if_owned(spark, staging_folder)


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder if this process created it or committed its parent. Return whether it was deleted."""
    if folder not in _created_here and folder.rpartition("/")[0] not in _committed_here:
        return False
    fs, path = _open(spark, folder)
    fs.delete(path, True)
    _created_here.discard(folder)
    _committed_here.discard(folder)
    return True


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    fs, path = _open(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_or_create_text(spark: SparkSession, parent: str, name: str, text: str) -> str:
    """Write a small text file to ``parent/name`` unless it already exists, and return the stored text."""
    fs, path = _open(spark, f"{parent}/{name}")
    if fs.exists(path):
        return read_text(spark, f"{parent}/{name}")
    with staged(spark, parent, name) as staging_path:
        stream = fs.create(_open(spark, staging_path)[1], False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
    return text


def _open(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
