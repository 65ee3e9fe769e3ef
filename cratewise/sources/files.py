"""Small-file access for local, HDFS and object store paths."""

import re
import uuid
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration, and therefore the cluster's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._location.toString()

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._location):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._location).getLength()

    def holds(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read the full contents of a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._entry(name)):
            error_class = FileExistsError if self.holds(name) else OSError
            raise error_class(f"cannot create {self.uri}/{name}")

    def _entry(self, name: str):
        return self._path_class(self._location, name)


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._fs.cancelDeleteOnExit(self._location)
        self._fs.delete(self._location, True)


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a `Folder.uri` to an Arrow file system and path, for Python workers, which have no JVM access."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return arrow_fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@")
    )


def put_file(folder_uri: str, name: str, content: bytes) -> None:
    """Write a file from a task. Retried or speculative tasks leave exactly one complete copy."""
    filesystem, folder_path = resolve_arrow_path(folder_uri)
    filesystem.create_dir(folder_path)
    temp_path = f"{folder_path}/.{uuid.uuid4().hex}.pending"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{folder_path}/{name}")
