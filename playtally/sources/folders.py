"""Directory operations on any Hadoop-compatible file system. Deletion is not supported."""

import copy

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path. `folder / "name"` returns a child."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the child names that Spark would read, excluding marker files and uncommitted output."""
        if not self.exists():
            return []
        child_names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in child_names if not name.startswith(("_", ".")))

    def rename(self, target: "Folder") -> None:
        """Rename this directory to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")
