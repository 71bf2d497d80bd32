"""Folder operations for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from skytally.session import overridden


class Folder:
    """A folder that may not exist yet. Names are ``/``-separated paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        qualified_path = self._files.makeQualified(root)
        self.path: str = qualified_path.toString()
        self._path_in_store: str = qualified_path.toUri().getPath()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._files.globStatus(self._at(pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.path) + 1 :] for match in matches
        )

    def names_read_by(self, df: DataFrame) -> list[str]:
        """Return the relative input file paths of a DataFrame read from this folder, including empty files."""
        # Join on the JVM side, as PySpark's ``inputFiles`` makes one JVM call per file.
        uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(
            df._jdf.inputFiles()
        ).mkString("\n")
        return [
            unquote(urlsplit(uri).path)[len(self._path_in_store) + 1 :]
            for uri in uris.splitlines()
        ]

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def touch(self, name: str) -> None:
        self._files.create(self._at(name), True).close()

    def read(self, name: str) -> bytes:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes) -> None:
        """Write a small file. New files are written atomically; existing files are overwritten in place."""
        write_path = (
            name
            if self.exists(name)
            else posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}.part")
        )
        with closing(self._files.create(self._at(write_path), True)) as stream:
            stream.write(content)
        if write_path != name:
            self.move(write_path, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a path within this folder, creating the destination's parent folders."""
        self.create(new_name.rpartition("/")[0])
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Could not move {self / name} to {self / new_name}.")

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary folder name under ``parent``. It is deleted on success and kept on failure."""
        name = f"{parent}/{uuid.uuid4().hex}"
        yield name
        self._files.delete(self._at(name), True)


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for many small files, for which Spark's defaults create far too many tasks."""
    return overridden(
        spark,
        {
            "spark.sql.files.openCostInBytes": 128 * 1024,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        },
    )
