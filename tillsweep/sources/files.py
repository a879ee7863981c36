"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import ExitStack

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

from tillsweep.errors import StorageError


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def parent(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).getParent().toString()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def matching(self, pattern: str, folders: bool = False) -> list[str]:
        """Return the sorted names of files (or folders, if `folders` is set) matching a glob."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [
            match.getPath().getName()
            for match in matches
            if match.isDirectory() == folders
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name, in sorted order, that matches a glob, or None."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target_path = self._path(target)
        if not self._fs.exists(target_path.getParent()):
            self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._path(source), target_path
        ):
            raise StorageError(
                f"cannot move {source} to {target}; is another writer at work?"
            )

    def copy(self, source: str, target: str) -> None:
        """Copy a file, skipping local checksum verification in case it was edited externally."""
        file_util = self._gateway.jvm.org.apache.hadoop.fs.FileUtil
        fs = self._fs
        if is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            fs = fs.getRawFileSystem()
        file_util.copy(
            fs, self._path(source), fs, self._path(target), False, False, fs.getConf()
        )

    def replace(self, source: str, target: str) -> None:
        """Rename a file and overwrite the target, atomically if the file system supports it."""
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path(source), self._path(target), options)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{self.parent(path)}/{unique_name('_draft')}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def temporary_folder(
        self, parent: str, prefix: str, scope: ExitStack | None
    ) -> str:
        """Create a folder that is deleted when `scope` closes, or on application exit if None."""
        folder = f"{parent}/{unique_name(prefix)}"
        hadoop_path = self._path(folder)
        self._fs.mkdirs(hadoop_path)
        if scope is None:
            self._fs.deleteOnExit(hadoop_path)
        else:
            scope.callback(self._fs.delete, hadoop_path, True)
        return folder
