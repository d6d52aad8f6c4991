"""Hadoop FileSystem wrappers for file operations that the DataFrame API lacks."""

from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A path on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop(self) -> tuple:
        """Hadoop's ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path

    def exists(self) -> bool:
        fs, path = self.hadoop
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self.hadoop
        return fs.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if not a directory."""
        fs, path = self.hadoop
        if not fs.isDirectory(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        fs, path = self.hadoop
        return fs.getContentSummary(path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of the file's size and modification time for change detection."""
        fs, path = self.hadoop
        status = fs.getFileStatus(path)
        return f"{status.getLen()}-{status.getModificationTime()}"

    def touch(self) -> None:
        """Create an empty file. This is atomic, even on object stores."""
        fs, path = self.hadoop
        fs.create(path, False).close()
