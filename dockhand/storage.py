"""Paths on any Hadoop-compatible file system, and the application's scratch space."""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache, cached_property
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPED_SCRATCH_DIR: ContextVar[StoragePath | None] = ContextVar(
    "brief_scratch", default=None
)


class ChecksumMismatchError(OSError):
    """Raised when a file does not match the checksum stored by its file system."""


@dataclass(frozen=True)
class StoredFile:
    """File metadata from a listing. `location` is absolute and `modified_at` is in UTC."""

    location: str
    size: int
    modified_at: datetime

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]


class StoragePath:
    """A file or directory path. Use its I/O for listings and small files, not unbounded tables."""

    def __init__(self, spark: SparkSession, uri: Location):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self.uri

    def __repr__(self) -> str:
        return f"StoragePath({self.uri!r})"

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self.uri.rpartition("/")[0])

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme, as Spark reports it."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def glob(self, pattern: str) -> list[StoragePath]:
        """Return sorted paths under this directory that match a glob such as `run=*/part-*`."""
        matches = self._file_system.globStatus((self / pattern)._path) or []
        uris = sorted(match.getPath().toString() for match in matches)
        return [StoragePath(self.spark, uri) for uri in uris]

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding hidden and temporary files."""
        return [path.name for path in self.glob("[!._]*")]

    def files(self) -> list[StoredFile]:
        """Recursively list files at or under this path, including hidden ones, sorted by path."""
        files, pending_paths = [], [self._path]
        while pending_paths:
            for status in self._file_system.listStatus(pending_paths.pop()):
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                    continue
                modified_at = datetime(1970, 1, 1) + timedelta(
                    milliseconds=status.getModificationTime()
                )
                files.append(
                    StoredFile(
                        status.getPath().toString(), status.getLen(), modified_at
                    )
                )
        return sorted(files, key=lambda file: file.location)

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                raise ChecksumMismatchError(
                    f"{self} does not match its checksum"
                ) from error
            raise
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def create(self, content: bytes) -> None:
        """Create this file atomically. Raises FileExistsError if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        temp_path = self.parent / f".{self.name}.{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content).encode())

    def move_to(self, target: StoragePath) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this directory recursively. Callers must only delete directories they created."""
        self._file_system.delete(self._path, True)

    def new_temporary_folder(self) -> StoragePath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self / f"dockhand-{uuid.uuid4().hex}"
        self._file_system.mkdirs(folder._path)
        self._file_system.deleteOnExit(folder._path)
        return folder

    @cached_property
    def _path(self):
        return _get_hadoop_path_class(self.spark.sparkContext)(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


Location = str | os.PathLike | StoragePath


def scratch_folder(spark: SparkSession) -> StoragePath:
    """Return a unique scratch path under the shared checkpoint directory.

    The path is valid until the application or an enclosing `brief_scratch` block exits.
    """
    if scoped_dir := _SCOPED_SCRATCH_DIR.get():
        return scoped_dir / uuid.uuid4().hex
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="dockhand-"))
        checkpoint_dir = context.getCheckpointDir()
    return (
        StoragePath(spark, _create_application_folder(context, checkpoint_dir))
        / uuid.uuid4().hex
    )


@contextmanager
def brief_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created in this block on exit. Intended for long-running jobs."""
    folder = scratch_folder(spark)
    token = _SCOPED_SCRATCH_DIR.set(folder)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_DIR.reset(token)
        folder.remove()


@cache
def _get_hadoop_path_class(context: SparkContext):
    return getattr(context._jvm, "org.apache.hadoop.fs.Path")


@cache
def _create_application_folder(context: SparkContext, shared: str) -> str:
    return StoragePath(SparkSession.active(), shared).new_temporary_folder().uri
