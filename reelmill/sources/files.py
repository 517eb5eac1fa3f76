"""Utilities for small files and directories on any file system that Spark can access."""

import os
import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed via the session's Hadoop configuration. Names may be nested paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, as Spark reports it."""
        return self._files.makeQualified(self._root).toString()

    def size_bytes(self) -> int:
        """Return the total size of all files in the directory and its subdirectories."""
        return self._files.getContentSummary(self._root).getLength()

    def last_number(self, pattern: str) -> int:
        """Find the highest n for which `pattern.format(n)` exists, assuming no gaps from 1."""
        highest, step = 0, 1
        while step:
            if self.has(pattern.format(highest + step)):
                highest, step = highest + step, step * 2
            else:
                step //= 2
        return highest

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        is_mounted = self._files.getUri().getScheme() == "file"
        published = (
            self._link(temp_name, name) if is_mounted else self.move(temp_name, name)
        )
        # Delete only the temporary file written by this call.
        self._files.delete(self._child(temp_name), False)
        return published

    def move(self, name: str, new_name: str) -> bool:
        """Rename an entry in this directory without overwriting an existing one."""
        target = self._child(new_name)
        return not self._files.exists(target) and self._files.rename(
            self._child(name), target
        )

    def make(self, name: str) -> str:
        """Create a subdirectory and return its path."""
        self._files.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def _link(self, name: str, new_name: str) -> bool:
        """Publish via a hard link, since a rename on a mount could overwrite a concurrent write."""
        root = self._files.makeQualified(self._root).toUri().getPath()
        try:
            os.link(f"{root}/{name}", f"{root}/{new_name}")
        except FileExistsError:
            return False
        except OSError:
            # Some mounts do not support hard links.
            return self.move(name, new_name)
        return True

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
