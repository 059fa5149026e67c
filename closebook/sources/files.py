"""Directory operations through the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system available to the session. Does not support deleting or overwriting data."""

    def __init__(self, spark: SparkSession, location: str):
        jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._array_text = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString
        root = self._hadoop_path(str(location))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(root).toString().rstrip("/")

    @property
    def uri(self) -> str:
        """The location as a percent-encoded URI."""
        return self._entry("").toUri().toASCIIString()

    def path(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._fs.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        escaped_location = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.location)
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escaped_location}/{pattern}")
        )
        if matches is None:
            return []
        # Formatting the array in the JVM, as "{path,path}", takes one Py4J round trip instead of several per match.
        listing = self._array_text(self._paths_of(matches))
        return sorted(f",{listing[1:-1]}".split(f",{self.location}/")[1:])

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def make(self, name: str = "") -> None:
        """Create the directory, or a subdirectory, if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Fails if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"cannot move {self.path(name)} to {self.path(new_name)}")

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))
