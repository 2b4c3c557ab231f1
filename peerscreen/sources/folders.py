"""Small-file I/O and directory listings on any file system Spark is configured for."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = partial(getattr, spark._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(
                self._java("org.apache.commons.io.IOUtils").toByteArray(stream)
            )
        finally:
            stream.close()

    def rename(self, target: HadoopPath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri()} to {target.uri()}")
