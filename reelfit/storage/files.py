"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark accepts."""

from __future__ import annotations

import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents where the names differ.
PYARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every machine."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme, in the form Spark's readers accept."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Return the PyArrow URI of an existing path, with Hadoop mount points resolved."""
    fs, hadoop_path = _resolve(spark, path)
    scheme, _, rest = fs.resolvePath(hadoop_path).toUri().toASCIIString().partition(":")
    return f"{PYARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, folder: str) -> int | None:
    """Return the total size of the files under a directory, or None if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_text_if_present(spark: SparkSession, path: str) -> str | None:
    """Like ``read_text``, but return None if the file is missing or is deleted concurrently."""
    try:
        return read_text(spark, path) if exists(spark, path) else None
    except Py4JJavaError:
        if exists(spark, path):
            raise
        return None


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    _write_and_close(fs.create(temp_path, False), text)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def overwrite_text(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small UTF-8 file. This is not atomic, so readers may see a partial write."""
    fs, hadoop_path = _resolve(spark, path)
    _write_and_close(fs.create(hadoop_path, True), text)


def _write_and_close(stream: Any, text: str) -> None:
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


class ExclusiveMarkerFile:
    """A marker file that exactly one of several concurrent writers succeeds in creating.

    The others get a ``FileExistsError``. Requires a file system with atomic create-if-absent:
    local and network disks, HDFS, or an object store with conditional writes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._token = uuid.uuid4().hex
        fs, hadoop_path = _resolve(spark, path)
        fs.mkdirs(hadoop_path.getParent())
        parent_uri = fs.resolvePath(hadoop_path.getParent()).toUri()
        if parent_uri.getScheme() == "file":
            # Hadoop's local file system checks and then creates, so two writers could both succeed.
            with open(f"{parent_uri.getPath()}/{hadoop_path.getName()}", "x") as marker:
                marker.write(self._token)
            return
        try:
            _write_and_close(fs.create(hadoop_path, False), self._token)
        except Py4JJavaError as error:
            if fs.exists(hadoop_path):
                raise FileExistsError(f"{path} was made by another run") from error
            raise

    def remove(self) -> None:
        """Delete the marker file, unless another run has replaced it."""
        if read_text_if_present(self._spark, self._path) == self._token:
            fs, hadoop_path = _resolve(self._spark, self._path)
            fs.delete(hadoop_path, False)


class OwnedDirectory:
    """A directory created by this run. The library never deletes any other directory.

    Raises ``FileExistsError`` if ``path`` already exists.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._target = _resolve(spark, path)
        if self._file_system.exists(self._target):
            raise FileExistsError(f"{path} was made by another run")
        if not self._file_system.mkdirs(self._target):
            raise OSError(f"cannot create {path}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for recursive deletion when the application exits."""
        self._file_system.deleteOnExit(self._target)
