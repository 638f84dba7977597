"""Minimal file operations for any file system that Spark supports. None of them deletes data."""

from __future__ import annotations

import hashlib
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex[:8]}.pending"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.reveal(temp_path, path)

    def reveal(self, temp_path: str, path: str) -> None:
        """Rename a newly written file or directory to its final `path`, which must not already exist."""
        if not self._fs.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not create {path}")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a hash of the paths, sizes and modification times of the data files under `paths`.

    The hash changes whenever a file is added, removed or rewritten. Only file metadata is read.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    summary = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr(tuple(summary)).encode()).hexdigest()[:16]
