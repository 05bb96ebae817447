"""Read and write small metadata files on local disk, HDFS or an object store."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A local rename overwrites its target, so serialize publishing across this application's threads.
_PUBLISH_LOCK = threading.Lock()


class HadoopFolder:
    """A directory accessed through the same Hadoop FileSystem that Spark uses for the path."""

    def __init__(self, spark: SparkSession, path: str):
        self._io = spark._jvm.org.apache.commons.io.IOUtils
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._path(name))

    def names_in(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.has(name):
            return []
        statuses = self._files.listStatus(self._path(name))
        return [status.getPath().getName() for status in statuses]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._root).getLength()

    def empty_files(self) -> Iterator[str]:
        """Yield the encoded URIs of zero-byte files at or below this path."""
        statuses = self._files.listFiles(self._root, True)
        while statuses.hasNext():
            status = statuses.next()
            if not status.getLen():
                yield status.getPath().toUri().toString()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Encode text as UTF-8 and write it with :meth:`publish_bytes`."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _PUBLISH_LOCK:
            is_published = not self.has(name) and self._files.rename(
                temp_path, self._path(name)
            )
        if not is_published:
            error_type = FileExistsError if self.has(name) else OSError
            raise error_type(f"Cannot create {self.uri}/{name}")

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Create a uniquely named temporary subdirectory and delete it on exit."""
        path = self._path(f"scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(path)
        try:
            yield path.toString()
        finally:
            self._files.delete(path, True)

    def _path(self, name: str):
        return self._path_type(self._root, name)
