"""File system operations that the DataFrame API does not provide.

They use the Hadoop FileSystem client, so they access the same storage with the same credentials
as Spark's own reads and writes.
"""

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that the session can access. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._path_of(self / name))

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in any session."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the names of the files and subfolders in this folder, non-recursively."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path_of(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file; return ``False`` if it already exists.

        Exactly one of two concurrent writers succeeds, provided that the file system supports an
        atomic create-if-absent operation: a rename on HDFS, or a hard link on a local disk.
        """
        temp_name = f".draft-{uuid4().hex}"
        temp_path = self._path_of(self.write_bytes(temp_name, text.encode()))
        try:
            if self._files.getUri().getScheme() != "file":
                final_path = self._path_of(self / name)
                return name not in self and self._files.rename(temp_path, final_path)
            os.link(
                f"{self.absolute_path()}/{temp_name}", f"{self.absolute_path()}/{name}"
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._files.delete(temp_path, False)

    def write_bytes(self, name: str, content: bytes) -> str:
        """Write a small new file and return its location."""
        stream = self._files.create(self._path_of(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self / name


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit or by ``remove``.

    Apart from its own temporary files, this is the only kind of path the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/claimroles-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
