"""File operations that the DataFrame API lacks, for any file system accessible to the session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Locations this process has reserved for its own output. Nothing outside them is ever deleted.
_owned_locations: set[str] = set()


class Folder:
    """A folder on a Hadoop-compatible file system. Names are paths relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(path).toString()

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(subfolder))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def data_files(self, location: str) -> dict[str, int]:
        """Return the size of each file at or under a full path, keyed by URI. Skips marker and checksum files."""
        sizes, path = {}, self._hadoop_path(location)
        fs = path.getFileSystem(self._fs.getConf())
        pending = [path]
        while pending:
            for status in fs.listStatus(pending.pop()):
                if status.isDirectory():
                    pending.append(status.getPath())
                elif (
                    not (file_uri := status.getPath().toString())
                    .rpartition("/")[2]
                    .startswith(("_", "."))
                ):
                    sizes[file_uri] = status.getLen()
        return sizes

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register its location as owned by this process."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _owned_locations.add(f"{self.uri}/{name}")
        return name

    def remove_own(self, name: str) -> bool:
        """Recursively delete a path, but only if this process reserved it or its direct parent with ``new_name``."""
        location = f"{self.uri}/{name}"
        is_owned = (
            location in _owned_locations
            or location.rpartition("/")[0] in _owned_locations
        )
        _owned_locations.discard(location)
        return is_owned and self._fs.delete(self._path(name), True)

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._path(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder without overwriting an existing destination."""
        if self.exists(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"{self.uri}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, draft_name: str) -> None:
        """Create a file atomically by writing to ``draft_name`` and renaming it. Fails if the file already exists."""
        stream = self._fs.create(self._path(draft_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(draft_name, name)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its location."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._fs.deleteOnExit(self._path(name))
        return f"{self.uri}/{name}"

    @contextmanager
    def borrowed_location(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary subfolder location, and delete anything written there when the block exits."""
        name = self.new_name(prefix)
        try:
            yield f"{self.uri}/{name}"
        finally:
            self.remove_own(name)
