"""Basic file operations on any Hadoop-compatible file system configured in Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.uri}/{name}")

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def mark(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._path.suffix(f"/{name}"), False).close()

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move a file or subfolder into `target` as `new_name`."""
        destination = target.create()._path.suffix(f"/{new_name}")
        if not self._files.rename(self._path.suffix(f"/{name}"), destination):
            raise OSError(
                f"could not move {self.uri}/{name} to {target.uri}/{new_name}"
            )


class TemporaryFolder(Folder):
    """A uniquely named folder created by this run. Only temporary folders can be deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent.uri}/{self.name}")
        self.create()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
