"""Helpers for small files and directories on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, or 0 if it doesn't exist."""
        path = self._hadoop_path(self.path)
        return (
            self._fs.getContentSummary(path).getLength() if self._fs.exists(path) else 0
        )

    def make(self, name: str) -> None:
        """Create a subdirectory if it doesn't exist."""
        self._fs.mkdirs(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)) or ())

    def names(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._child(pattern)) or ()
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, name: str, text: str) -> None:
        with closing(self._fs.create(self._child(name), False)) as stream:
            stream.write(text.encode("utf-8"))

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed file or directory to its final name, which must not already exist."""
        target_path = self._child(name)
        if self._fs.exists(target_path) or not self._fs.rename(
            self._child(temp_name), target_path
        ):
            raise FileExistsError(
                f"could not publish {self.path}/{name}: the name is taken"
            )
