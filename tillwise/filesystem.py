"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

# Empty marker file that identifies a published folder. Spark's readers skip names that start with "_".
_PUBLISHED_MARKER = "_PUBLISHED"


def generate_timestamped_id() -> str:
    """Return a unique ID prefixed with its UTC creation time, for use by retention policies."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are relative to its root."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self._root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self, name: str) -> list[str]:
        """List a folder's entries, excluding the hidden ones that Spark's readers skip."""
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )
        return [entry for entry in entries if not entry.startswith(("_", "."))]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus(self._locate(pattern))
        return matches[-1].getPath().getName() if matches else None

    def qualified(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._files.makeQualified(self._hadoop_path(self._root)).toString()

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint of the path, modification time, file count and total size, for change detection."""
        path = self._locate(name)
        mtime = self._files.getFileStatus(path).getModificationTime()
        summary = self._files.getContentSummary(path)
        return f"{self.qualified()}/{name}@{mtime}:{summary.getFileCount()}:{summary.getLength()}"

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Call `write` on a staging folder, then rename it to `name` so that readers never see partial output.

        The previously published version is archived under `_replaced/`. Any other content at `name` raises an error.
        """
        if (
            self.exists(name)
            and not self.exists(f"{name}/{_PUBLISHED_MARKER}")
            and self._files.listStatus(self._locate(name))
        ):
            raise FileExistsError(
                f"{self.path(name)} holds files that this library did not publish"
            )
        publish_id = generate_timestamped_id()
        staging_dir = f"_drafts/{publish_id}"
        write(self.path(staging_dir))
        self._files.createNewFile(self._locate(f"{staging_dir}/{_PUBLISHED_MARKER}"))
        if self.exists(name):
            self.move(name, f"_replaced/{name}/{publish_id}")
        self.move(staging_dir, name)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise if it already exists."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a binary file atomically; raise if it already exists."""
        temp_path = self._locate(f"{name}.{uuid4().hex}.draft")
        target = self._locate(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(self.path(name))

    def move_into(self, name: str, target: str) -> None:
        """Recursively merge a folder's remaining contents into `target`, using as few renames as possible."""
        if not self.exists(name):
            return
        if not self.exists(target):
            self.move(name, target)
            return
        for entry in self.names(name):
            self.move_into(f"{name}/{entry}", f"{target}/{entry}")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder; raise if the destination already exists."""
        target = self._locate(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._locate(name), target
        ):
            raise OSError(f"cannot move {self.path(name)} to {self.path(new_name)}")

    def remove_own(self, name: str) -> None:
        """Recursively delete a uniquely named folder that the caller created and populated in this run."""
        if not self._files.delete(self._locate(name), True):
            raise OSError(f"cannot remove {self.path(name)}")

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


class TempFolder(Folder):
    """A uniquely named temporary folder under `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tillwise-{uuid4().hex}")
        self._own = self._hadoop_path(self._root)
        self._files.mkdirs(self._own)
        self._files.deleteOnExit(self._own)

    def discard(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._files.delete(self._own, True)
        self._files.cancelDeleteOnExit(self._own)
