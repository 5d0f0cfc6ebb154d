"""Utilities for small metadata files on any file system that Spark is configured for."""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.errors import ConcurrentWrite


@dataclass(frozen=True)
class Folder:
    """A folder on the cluster's shared storage, accessed through the same Hadoop connectors as the tables."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know the cluster's default file system."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def absolute(self) -> "Folder":
        """Return this folder with a fully qualified, session-independent path."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._location).toString()
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._location)

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def holds(self, name: str) -> bool:
        """Return whether the folder directly contains a file or subfolder with this name."""
        return self._file_system.exists(self._location.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return (
            self._file_system.getContentSummary(self._location).getLength()
            if self.exists()
            else 0
        )

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._file_system.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file atomically. See ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._location.suffix(f"/{name}")
        temp_path = self._location.suffix(f"/_unfinished-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def move_to(self, target: "Folder") -> None:
        """Rename the folder."""
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder without creating it on storage."""
        return OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    @cached_property
    def _location(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Folder):
    """A folder owned by the current run. The library never deletes any other kind of folder."""

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_all_but(self, names_to_keep: Collection[str]) -> None:
        """Delete all direct children except those in ``names_to_keep``."""
        for status in self._file_system.listStatus(self._location):
            if status.getPath().getName() not in names_to_keep:
                self._file_system.delete(status.getPath(), True)


class Journal:
    """An append-only log of JSON documents, numbered consecutively from 1. The highest version is current."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._last_seen = 0

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if the journal is empty.

        A stream appends a document every batch, so this uses exponential search instead of listing the folder.
        """
        version, step = self._last_seen, 1
        while step:
            if self._folder.holds(_document_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = version
        return version

    def read(self, version: int) -> dict[str, Any]:
        """Read the document at the given version. Version 0 is empty."""
        return (
            json.loads(self._folder.read_text(_document_name(version)))
            if version
            else {}
        )

    def add(self, version: int, document: dict[str, Any]) -> None:
        """Write the document at the given version. Retrying an identical write, e.g. after a restart, is a no-op."""
        payload = json.dumps(document)
        try:
            self._folder.create_text(_document_name(version), payload)
        except FileExistsError as exc:
            if self.read(version) != json.loads(payload):
                raise ConcurrentWrite(f"another job wrote {exc} first") from exc


def to_jvm_paths(spark: SparkSession, paths: Sequence[str]) -> Sequence[str]:
    """Convert reader paths to a JVM collection in one call. A Python list would cost a Py4J round trip per path."""
    return getattr(
        spark._jvm, "org.apache.hadoop.util.StringUtils"
    ).getStringCollection("\0".join(paths), "\0")


def _document_name(version: int) -> str:
    return f"{version:010d}.json"
