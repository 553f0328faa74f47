"""A minimal Hadoop FileSystem wrapper for table operations on any file system that Spark can write to."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """A client for the file system containing ``location``. It deletes only directories created by this instance."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isFile()

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def any_match(self, pattern: str) -> bool:
        return bool(self._system.globStatus(self._path(pattern)))

    def find(self, base_dir: str, pattern: str) -> list[str]:
        """Return the sorted glob matches relative to ``base_dir``. Paths are fetched from the JVM as a single string."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._path(f"{base_dir}/{pattern}"))
        paths = (
            self._as_sequence(self._paths_of(matches)).mkString("\0").split("\0")
            if matches
            else []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_own_folder(self, path: str) -> None:
        """Create a directory that :meth:`discard` is allowed to delete. Fails if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._own_folders.add(path)

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted when the application exits. Fails if the path already exists."""
        self.make_own_folder(path)
        self._system.deleteOnExit(self._path(path))

    def discard(self, path: str) -> None:
        """Recursively delete a directory created by :meth:`make_own_folder`. Any other path is ignored."""
        if path in self._own_folders:
            self._system.delete(self._path(path), True)
            self._own_folders.remove(path)

    def write(self, path: str, content: bytes = b"") -> None:
        """Write a small file. Fails if the path already exists."""
        stream = self._system.create(self._path(path), False)
        stream.write(content)
        stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a directory with a single rename. This is a no-op if ``target`` exists, so it is safe to retry."""
        if not self.exists(target) and not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not move {source} to {target}.")
