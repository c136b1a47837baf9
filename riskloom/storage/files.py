"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for use on any node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def first_data_file(self) -> str | None:
        """Return the name of any file at or under this path that Spark would not skip as hidden."""
        files = self._fs.listFiles(self._path, True) if self.exists() else None
        while files and files.hasNext():
            path = files.next().getPath()
            if not any(
                p.getName().startswith(("_", ".")) for p in (path, path.getParent())
            ):
                return path.getName()
        return None

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matches in sorted order."""
        statuses = self._fs.globStatus(self._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def remove(self) -> None:
        """Delete this path recursively."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this path when the Spark application exits."""
        self._fs.deleteOnExit(self._path)

    def write_bytes(self, content: bytes, replace: bool = False) -> None:
        """Create a small file and its parent directories. Fail if it exists, unless ``replace``."""
        stream = self._fs.create(self._path, replace)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write UTF-8 text to a new file using :meth:`write_bytes`."""
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
