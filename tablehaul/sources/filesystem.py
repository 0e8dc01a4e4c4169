"""Manage small control files (definitions, lists, ledger entries) on any file system that Spark can access."""

from __future__ import annotations

import logging
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tablehaul.errors import NotFound

log = logging.getLogger(__name__)

_PUBLISH_LOCK = threading.Lock()


class FileSystem:
    """Hadoop FileSystem wrapper. String paths, with or without a scheme, resolve via the session's Hadoop config."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def resolve(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        fs, hadoop_path = self.resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path)

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self.resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        statuses = fs.listStatus(hadoop_path)
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self.resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self.resolve(folder)
        fs.mkdirs(hadoop_path)

    def move(self, path: str, target: str) -> None:
        """Rename a file or directory within the same file system. An existing target is never overwritten."""
        (fs, source_path), (_, target_path) = self.resolve(path), self.resolve(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"{path} could not be moved to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_lines(self, path: str) -> list[str]:
        """Return the non-empty lines of a list or mapping file."""
        if not self.exists(path):
            raise NotFound(f"there is no file {path}")
        lines = (line.removesuffix("\r") for line in self.read_text(path).split("\n"))
        return [line for line in lines if line]

    def publish(self, path: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        fs, target_path = self.resolve(path)
        temp_path = self._path_class(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _PUBLISH_LOCK:
            published = not fs.exists(target_path) and fs.rename(temp_path, target_path)
        if not published:
            fs.delete(temp_path, False)
            raise FileExistsError(path)


class OwnedFolder:
    """A uniquely named directory owned by the current run.

    The library deletes data only through this class, so a run can delete only what it wrote itself.
    """

    def __init__(self, fs: FileSystem, parent: str, prefix: str):
        self._files = fs
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"

    def remove(self, subdir: str | None = None) -> None:
        """Delete the directory, or only ``subdir`` within it. Cleanup is best effort and never fails a job."""
        try:
            if subdir is None or subdir in self._files.children(self.path):
                fs, hadoop_path = self._files.resolve(
                    self.path if subdir is None else f"{self.path}/{subdir}"
                )
                fs.delete(hadoop_path, True)
        except Py4JJavaError:
            log.warning("files were left behind in %s", self.path, exc_info=True)
