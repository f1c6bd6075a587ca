"""File I/O for any Arrow-supported file system: a local or mounted disk, HDFS, S3, GCS or Azure."""

import hashlib
import io
import os
import posixpath
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_SCHEME = re.compile("[A-Za-z][A-Za-z0-9+.-]*:/")
STAGING_DIR = "_staging"
_BUFFER_BYTES = 64 << 10

MAX_NAME_BYTES = 255
LONG_NAMES_DIR = "_long_names"
HASHED_NAME_PREFIX = "long-name-"
_HASHED_NAME_PATTERN = re.compile(HASHED_NAME_PREFIX + "[0-9a-f]{64}")


class Entry(NamedTuple):
    """A file or folder. The size and modification time (epoch microseconds) are None if unknown."""

    path: str
    is_file: bool
    size: int | None = None
    modified_at: int | None = None


def _entry(path: str, info: fs.FileInfo) -> Entry:
    return Entry(path, info.is_file, info.size, info.mtime_ns and info.mtime_ns // 1000)


class StorageError(Exception):
    """Raised when a read fails for a reason unrelated to the file's content."""


class _GuardedStream(io.RawIOBase):
    """A stream that re-raises an OSError from a read as a StorageError.

    Parsers treat an OSError as file corruption, whereas a transient outage should fail the task.
    """

    def __init__(self, file: pa.NativeFile):
        self._file, self._position = file, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = os.SEEK_SET) -> int:
        if whence == os.SEEK_SET and offset < 0:
            raise ValueError("A file has no negative positions.")
        self._position = max(offset + (0, self._position, self._file.size())[whence], 0)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if (num_bytes := min(len(buffer), self._file.size() - self._position)) <= 0:
            return 0
        try:
            content = self._file.read_at(num_bytes, self._position)
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


def qualify_location(spark: SparkSession, location: str | os.PathLike) -> str:
    """Qualify `location` with Spark's default file system, so that Spark and Arrow resolve it the same way."""
    location = os.fspath(location).rstrip("/")
    if _SCHEME.match(location):
        return location
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(location)}"
    if not location.startswith("/"):
        raise ValueError(f"Give an absolute location instead of {location!r}.")
    return default_fs.rstrip("/") + location


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a qualified location."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )


def _to_storage_name(name: str) -> str:
    is_valid = len(name.encode()) <= MAX_NAME_BYTES and "\0" not in name
    return (
        name
        if is_valid
        else HASHED_NAME_PREFIX + hashlib.sha256(name.encode()).hexdigest()
    )


def stored_path(path: str) -> str:
    """Return the relative path at which a `Folder` stores `path`. Only names that need hashing are changed."""
    return "/".join(map(_to_storage_name, path.split("/")))


class Folder:
    """Access to the files under a qualified location by relative path. Each task creates its own instance.

    Any name can be stored. A name that is invalid on disk (too long or containing a NUL) is stored under the hashed
    name `long-name-<SHA-256>`. The file `_long_names/<hashed name>` holds the original name, which listings return.
    """

    def __init__(self, location: str):
        self._files, self._root = open_location(location)
        self._has_folders = self._files.type_name in ("local", "hdfs")
        self._make_folder = lru_cache(self._files.create_dir)

    def exists(self, path: str) -> bool:
        return self._files.get_file_info(f"{self._root}/{stored_path(path)}").is_file

    def details(self, paths: Sequence[str]) -> list[Entry]:
        """Return an entry for each path. For a missing path, `is_file` is False and the metadata is None."""
        file_infos = self._files.get_file_info(
            [f"{self._root}/{stored_path(path)}" for path in paths]
        )
        return list(map(_entry, paths, file_infos))

    def count_numbered(self, path_template: str) -> int:
        """Count the files that `path_template` numbers consecutively from 1, by binary search rather than listing."""

        def is_missing(number: int) -> bool:
            return not self.exists(path_template.format(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def open(self, path: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._root}/{stored_path(path)}")

    @contextmanager
    def open_for_parsing(self, path: str) -> Iterator[io.BufferedReader]:
        with self.open(path) as file:
            yield io.BufferedReader(_GuardedStream(file), _BUFFER_BYTES)

    def read(self, path: str) -> bytes:
        with self.open(path) as stream:
            return stream.read()

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a staging file, which is moved to `path` only after the write completes."""
        target_path = self._target(path)
        staging_path = f"{self._root}/{STAGING_DIR}/{uuid.uuid4().hex}"
        if self._has_folders:
            self._make_folder(posixpath.dirname(staging_path))
            self._make_folder(posixpath.dirname(target_path))
        output = self._files.open_output_stream(
            staging_path, compression=None, buffer_size=_BUFFER_BYTES
        )
        try:
            with output as stream:
                yield stream
            self._files.move(staging_path, target_path)
        except Exception:
            self._files.delete_file(staging_path)
            raise

    def write(self, path: str, content: bytes) -> None:
        """Write a whole file atomically. Object store writes are already atomic, so they skip staging."""
        if self._has_folders:
            output = self.create(path)
        else:
            output = self._files.open_output_stream(
                self._target(path), compression=None
            )
        with output as stream:
            stream.write(content)

    def write_new(self, path: str, content: bytes) -> bool:
        """Write a file if it doesn't exist yet, and return whether it was written.

        On a disk that supports hard links, exactly one concurrent writer succeeds. Other storage falls back to an
        existence check and a read after the write, which leaves a short race window in which two writers can succeed.
        """
        if self._files.type_name == "local":
            staging_path = f"{STAGING_DIR}/{uuid.uuid4().hex}"
            target_path = self._target(path)
            self.write(staging_path, content)
            try:
                self._make_folder(posixpath.dirname(target_path))
                with suppress(OSError):
                    os.link(f"{self._root}/{staging_path}", target_path)
                    return True
            finally:
                self._files.delete_file(f"{self._root}/{staging_path}")
        if self.exists(path):
            return False
        self.write(path, content)
        return self.read(path) == content

    def check_writable(self) -> None:
        """Write and delete a probe file, raising if the storage isn't writable."""
        probe_path = f"{STAGING_DIR}/{uuid.uuid4().hex}"
        self.write(probe_path, b"probe")
        self._files.delete_file(f"{self._root}/{probe_path}")

    def children(self, path: str = "") -> Iterator[Entry]:
        """Yield the files and folders directly under `path` with their relative paths, including hidden and empty ones.

        Metadata is included only if the storage returns it with the listing.
        """
        for entry in self._entries(f"{self._root}/{stored_path(path)}".rstrip("/")):
            name = self._full_name(entry.path)
            if path or name not in (STAGING_DIR, LONG_NAMES_DIR):
                yield entry._replace(path=posixpath.join(path, name))

    def spelled_out(self, storage_path: str) -> str:
        """Resolve a storage path to the original path. This is the inverse of `stored_path`."""
        return (
            storage_path
            if storage_path.startswith(f"{LONG_NAMES_DIR}/")
            else "/".join(map(self._full_name, storage_path.split("/")))
        )

    def _full_name(self, name: str) -> str:
        is_hashed = _HASHED_NAME_PATTERN.fullmatch(name) and self.exists(
            f"{LONG_NAMES_DIR}/{name}"
        )
        return self.read(f"{LONG_NAMES_DIR}/{name}").decode() if is_hashed else name

    def _entries(self, folder: str) -> Iterator[Entry]:
        """List a folder. Local disks are scanned lazily; on other storage, Arrow can only fetch the whole listing."""
        if self._files.type_name != "local":
            for info in self._files.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            ):
                yield _entry(info.path.rpartition("/")[2], info)
        elif os.path.isdir(folder):
            with os.scandir(folder) as entries:
                yield from (Entry(entry.name, entry.is_file()) for entry in entries)

    def _target(self, path: str) -> str:
        """Validate `path` and return the storage path to write to.

        The originals of hashed names are recorded first, so that a listing never finds a name it can't resolve.
        """
        for name in path.split("/"):
            if name in ("", ".", ".."):
                raise ValueError(f"{path!r} doesn't name a file inside the folder.")
            if _to_storage_name(name) != name:
                self.write(f"{LONG_NAMES_DIR}/{_to_storage_name(name)}", name.encode())
        return f"{self._root}/{stored_path(path)}"
