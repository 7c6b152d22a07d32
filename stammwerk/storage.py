"""Small-file I/O and directory listings on any file system Spark supports. This module never deletes files."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including the file system scheme."""
        return self._fs.makeQualified(self._locate(name)).toString()

    def names(self, name: str = ".") -> list[str]:
        """Return the sorted entry names of this directory or a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )

    def size_in_bytes(self, name: str) -> int:
        return (
            self._fs.getContentSummary(self._locate(name)).getLength()
            if self.exists(name)
            else 0
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        return self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> bool:
        """Create a file atomically. If it already exists, leave it unchanged and return False.

        Where a rename never overwrites, as on HDFS, only one concurrent writer succeeds. Local disks and object
        stores do not guarantee this, so on those only one writer at a time may create a given file.
        """
        destination = self._locate(name)
        temp_path = self._hadoop_path(
            destination.getParent(), f".pending-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self._fs.exists(destination) and self._fs.rename(
            temp_path, destination
        )

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
