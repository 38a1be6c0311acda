"""Direct file access from tasks, for formats and file names that Spark's writers do not support."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

from spinlake.sources.filesystem import Location

# Maps Arrow's S3 options to the equivalent Hadoop S3A config keys.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}

_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class TaskFolder:
    """A handle to a shared directory, created on the driver and serialized to tasks."""

    filesystem: fs.FileSystem = field(repr=False)
    path: str

    @classmethod
    def at(cls, location: Location) -> TaskFolder:
        """Create a handle to an existing directory using the session's filesystem configuration.

        Mount tables such as ``viewfs://`` are resolved, and S3 keys, endpoint and region are taken
        from the session's Hadoop configuration. Other stores use Arrow's default authentication.
        """
        scheme, authority, path = location.resolved()
        if scheme == "file":
            return cls(fs.LocalFileSystem(), path)
        if scheme in ("s3", "s3a"):
            return cls(
                fs.S3FileSystem(**s3_options(authority, location.setting)),
                authority + path,
            )
        return cls(*fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}"))

    @classmethod
    def if_reachable(cls, location: Location) -> TaskFolder | None:
        """Like :meth:`at`, but return None if the directory is missing or inaccessible to Arrow."""
        if not location.exists():
            return None
        try:
            task_folder = cls.at(location)
            file_type = task_folder.filesystem.get_file_info(task_folder.path).type
        except (OSError, pa.ArrowException):
            return None
        return task_folder if file_type == fs.FileType.Directory else None

    def entries(self, relative_path: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_dir)`` for each entry in a directory."""
        selector = fs.FileSelector(posixpath.join(self.path, relative_path))
        for entry in self.filesystem.get_file_info(selector):
            yield entry.base_name, entry.type == fs.FileType.Directory

    def open(self, relative_path: str) -> pa.NativeFile:
        """Open a file for reading raw bytes."""
        return self.filesystem.open_input_file(posixpath.join(self.path, relative_path))

    @contextmanager
    def create(self, relative_path: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically, so that task retries never expose partial output."""
        target_path = posixpath.join(self.path, relative_path)
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid4().hex}"
        self.filesystem.create_dir(parent_dir)
        with self.filesystem.open_output_stream(
            temp_path, None, _BUFFER_BYTES
        ) as stream:
            yield stream
        self.filesystem.move(temp_path, target_path)


def s3_options(bucket: str, get_setting: Callable[[str], str | None]) -> dict[str, str]:
    """Build Arrow's S3 options for a bucket. Per-bucket Hadoop settings override global ones."""
    options = {
        option: get_setting(f"fs.s3a.bucket.{bucket}.{key}")
        or get_setting(f"fs.s3a.{key}")
        for option, key in _S3_OPTIONS.items()
    }
    return {option: value for option, value in options.items() if value}
