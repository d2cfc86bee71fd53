"""File system helpers built on the Hadoop FileSystem API, so they support any URI Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def is_file(self) -> bool:
        return self._filesystem.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._filesystem.listStatus(self._path)
        )
        # Fetch the whole listing as one string to avoid a JVM round trip per entry.
        listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return (
            sorted(f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:])
            if listing
            else []
        )

    @contextmanager
    def lines(self) -> Iterator[Iterator[str]]:
        """Open a UTF-8 file and yield a lazy iterator over its lines."""
        io = self.spark._jvm.java.io
        reader = io.BufferedReader(
            io.InputStreamReader(self._filesystem.open(self._path), "UTF-8")
        )
        try:
            yield iter(reader.readLine, None)
        finally:
            reader.close()

    def create_file(self, content: str = "") -> None:
        """Create a small file. Raises an error rather than overwriting an existing one."""
        stream = self._filesystem.create(self._path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def new_temporary_folder(self) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        temp_dir = self / f"plumeledger-{uuid.uuid4().hex}"
        if temp_dir.exists():
            raise FileExistsError(temp_dir.uri)
        self._filesystem.mkdirs(temp_dir._path)
        self._filesystem.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def passing_folder(self) -> Iterator["Location"]:
        """Like :meth:`new_temporary_folder`, but delete the directory when the context exits."""
        temp_dir = self.new_temporary_folder()
        try:
            yield temp_dir
        finally:
            self._filesystem.delete(temp_dir._path, True)
