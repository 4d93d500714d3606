"""Utilities for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections import deque

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# A long-running job retains this many of its own versions so that in-flight reads of recent ones can finish.
RETAINED_VERSIONS = 12


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder accessed through the session's Hadoop FileSystem. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._hadoop_path(self / name)

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def _glob(self, pattern: str):
        return (
            self._system.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, in path order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        matches = self._glob(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_json(self, name: str) -> dict:
        """Read a JSON file. A corrupt file raises ``ValueError``; other file system errors propagate unchanged."""
        stream = self._system.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        except Py4JJavaError as error:
            if "ChecksumException" in error.java_exception.getClass().getName():
                raise ValueError(f"{self / name} is damaged") from error
            raise
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        stream = self._system.create(self._entry(name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def reveal(self, staging_name: str, name: str) -> None:
        """Publish a staged file or folder by renaming it to ``name``, which must not already exist."""
        if self.has(name) or not self._system.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise FileExistsError(
                f"cannot publish {self / name}; is another job writing there?"
            )
        if staging_name in self._own:
            self._own ^= {staging_name, name}

    def new_name(self, prefix: str) -> str:
        """Generate and track a unique name. Only tracked entries can be deleted by ``remove_own``."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def remove_own(self, but: set[str]) -> None:
        """Delete the entries that this instance tracks through ``new_name``, except those in ``but``."""
        for name in self._own - but:
            self._system.delete(self._entry(name), True)
        self._own &= but


class Journal:
    """A log of sequentially numbered JSON records. Each is written atomically and supersedes the previous one."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._recent: deque[str] = deque(maxlen=RETAINED_VERSIONS)

    def _last_name(self) -> str | None:
        return self.folder.last_name("[0-9]*.json")

    def is_empty(self) -> bool:
        return self._last_name() is None

    def latest(self) -> dict | None:
        name = self._last_name()
        return self.folder.read_json(name) if name else None

    def add(self, record: dict) -> None:
        sequence_no = int((self._last_name() or "0").removesuffix(".json")) + 1
        staging_name = self.folder.new_name("_draft")
        self.folder.write_json(staging_name, record)
        self._recent.append(f"{sequence_no:012d}.json")
        self.folder.reveal(staging_name, self._recent[-1])
        self.folder.remove_own(but=set(self._recent))
