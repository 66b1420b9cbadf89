"""File utilities for any Hadoop-compatible file system that the Spark session can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import SparkSession

_NAMES_PER_PAGE = 50_000


def _resolve(spark: SparkSession, location: str):
    """Return the Hadoop file system and path for ``location``, using the session's credentials."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` fully qualified, with its scheme and absolute path."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def without_globbing(location: str) -> str:
    """Escape glob characters in ``location``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert ``location`` to an Arrow file system URI, for tasks that write files directly."""
    return re.sub(r"^s3a:", "s3:", quote(qualify_path(spark, location), safe=":/@"))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def iter_name_pages(spark: SparkSession, folder: str) -> Iterator[list[str]]:
    """Yield pages of the names in ``folder``, including the empty and hidden files that Spark's readers skip."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    pages = spark._jvm.scala.Predef.genericWrapArray(paths).grouped(_NAMES_PER_PAGE)
    while pages.hasNext():
        # Fetch each page as one string; iterating over the array would cost a Py4J call per file.
        yield [
            entry.rpartition("/")[2]
            for entry in pages.next().mkString("\0").split("\0")
        ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Collect all names from ``iter_name_pages`` into a list. Use only for small folders."""
    return [name for page in iter_name_pages(spark, folder) for name in page]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically. Raises ``FileExistsError`` if it already exists."""
    file_system, target = _resolve(spark, location)
    temp_path = ManagedPath(spark, target.getParent().toString(), "_pending")
    _, source = _resolve(spark, temp_path.location)
    stream = file_system.create(source, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(source, target):
        temp_path.remove()
        raise FileExistsError(location)


class ManagedPath:
    """A new, uniquely named path under ``parent``. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._path = _resolve(spark, self.location)

    def remove(self) -> None:
        """Delete this path recursively."""
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)

    def make_temporary(self) -> None:
        """Create a folder at this path that is deleted when the application exits."""
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
