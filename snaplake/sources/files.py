"""Marker file and directory operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Writer options that disable Hadoop's local checksum files, which double the file count. Parquet has its own checksums.
NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``. Not used for bulk data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")
        self._system = self._path(root).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified form (scheme and absolute path) of a path on any file system."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._conf).makeQualified(hadoop_path).toString()
        )

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing. Other errors raise."""
        if not self.exists(directory):
            return []
        # Concatenate the paths in the JVM so that a listing of any size is transferred in a single Py4J call.
        paths = self._hadoop("FileUtil").stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith((".", "_"))
        )

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted on application exit. The parent is left in place."""
        temp_dir = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def passing_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named temporary directory and delete it when the context exits."""
        temp_dir = self.make_temporary_folder(parent, prefix)
        try:
            yield temp_dir
        finally:
            self.remove(temp_dir)
            self._system.cancelDeleteOnExit(self._path(temp_dir))

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use this only on uniquely named directories that the caller created."""
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str, replace: bool = False) -> None:
        """Write a file atomically by writing to a hidden temporary file and renaming it.

        Fails if the file already exists, unless ``replace`` is set.
        """
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path, replace)

    def move(self, source: str, target: str, replace: bool = False) -> None:
        """Rename atomically. Fails if the target already exists, unless ``replace`` is set."""
        if not self.exists(target):
            if not self._system.rename(self._path(source), self._path(target)):
                raise OSError(f"Could not move {source} to {target}")
        elif replace:
            rename_options = self._hadoop("Options$Rename")
            overwrite = rename_options.values()[rename_options.OVERWRITE.ordinal() :][
                :1
            ]
            file_context = self._hadoop("FileContext").getFileContext(
                self._system.getUri(), self._conf
            )
            file_context.rename(self._path(source), self._path(target), overwrite)
        else:
            raise FileExistsError(target)

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")
