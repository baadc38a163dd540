"""I/O for small files (manifests, scores, models) on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem for its path. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(subfolder))
        )

    def size(self, name: str) -> int:
        """Return the size of a file or subfolder in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._child(name)).getLength()
            if self.exists(name)
            else 0
        )

    def read_json(self, name: str):
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content) -> None:
        self.write_text(name, json.dumps(content, ensure_ascii=False) + "\n")

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_json(self, name: str, content) -> None:
        """Create a JSON file atomically. Raise `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_json(temp_name, content)
        if self.exists(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was published by another writer")

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")
