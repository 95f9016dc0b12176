"""Directory listings and small text file I/O on any file system available to the Spark session."""

import fcntl
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_THREAD_LOCK = threading.Lock()


class SharedFolder:
    """A folder accessed through the session's Hadoop configuration. Paths are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._files.makeQualified(self._new_path(root)).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def subfolders(self, name: str = "") -> list[str]:
        statuses = self._files.listStatus(self._path(name)) if self.exists(name) else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name, in sort order, that matches a glob pattern, or None if there is no match."""
        matches = self._files.globStatus(
            self._new_path(f"{escape_glob(self.root)}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    def move(self, name: str, new_name: str) -> None:
        target = self._path(new_name)
        if not (
            self._files.mkdirs(target.getParent())
            and self._files.rename(self._path(name), target)
        ):
            raise OSError(f"Could not move {self.root}/{name} to {new_name}.")

    def change_suffixes(self, pattern: str, old_suffix: str, new_suffix: str) -> None:
        """Replace `old_suffix` with `new_suffix` on files matching a glob. Spark's writers cannot set the suffix."""
        for status in (
            self._files.globStatus(
                self._new_path(f"{escape_glob(self.root)}/{pattern}{old_suffix}")
            )
            or []
        ):
            path = status.getPath()
            if not self._files.rename(
                path,
                self._new_path(
                    path.getParent(),
                    path.getName().removesuffix(old_suffix) + new_suffix,
                ),
            ):
                raise OSError(f"Could not rename {path.toString()}.")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. If it already exists, leave it unchanged and return False."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with self._turn():
            published = not self.exists(name) and self._files.rename(
                self._path(temp_name), self._path(name)
            )
        if not published and not self.exists(name):
            raise OSError(f"Could not publish {self.root}/{name}.")
        return published

    @contextmanager
    def _turn(self) -> Iterator[None]:
        """Hold the write lock. HDFS rejects a rename onto an existing file, but a mounted file system does not."""
        with _THREAD_LOCK:
            if self.root.startswith("file:"):
                with open(f"{self.root.removeprefix('file:')}/_lock", "a") as lock_file:
                    fcntl.flock(lock_file, fcntl.LOCK_EX)
                    yield
            else:
                yield

    def _path(self, name: str):
        return self._new_path(f"{self.root}/{name}")


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that `text` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)
