"""Basic file operations on any Hadoop-compatible file system the session can access."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a Hadoop URI: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The location as a URI, with special characters escaped."""
        return self._path.toUri().toString()

    def resolved(self) -> tuple[str, str, str]:
        """Return the scheme, authority and path of an existing location, resolving mount points."""
        uri = self._fs.resolvePath(self._path).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def setting(self, name: str) -> str | None:
        """Return a value from the Hadoop configuration of this location's file system."""
        return self._fs.getConf().get(name)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[Location]:
        """List the directory's entries, or return an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [Location(self._spark, entry.getPath().toString()) for entry in entries]

    def glob(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a Hadoop glob, including hidden ones."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self))
        matches = self._fs.globStatus(
            Location(self._spark, f"{escaped_path}/{pattern}")._path
        )
        return sorted(entry.getPath().toString() for entry in matches or [])

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete a file or directory recursively. Use only on paths the caller created this run."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)
