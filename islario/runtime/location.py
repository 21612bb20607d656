"""Lightweight metadata operations on any Hadoop-compatible file system."""

import json
import os
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by any path that ``spark.read`` accepts."""

    def __init__(self, spark: SparkSession, path: "PathLike"):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str | int) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def hidden_sibling(self, suffix: str) -> "Location":
        """Return a dot-prefixed sibling path, which Spark's readers ignore."""
        parent, separator, name = self.path.rpartition("/")
        return Location(self.spark, f"{parent}{separator}.{name}.{suffix}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, which resolves identically in any session."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def numbered_children(self) -> list[int]:
        """Return the numeric entry names as integers, in ascending order."""
        return sorted(int(name) for name in self.children() if name.isdigit())

    def read_json(self) -> Any:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create a small JSON file atomically, so readers never see a partial write."""
        temp_file = self.hidden_sibling(uuid.uuid4().hex)
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(value, ensure_ascii=False, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination):
            raise FileExistsError(
                f"{target} already exists; is another run writing here?"
            )
        if not fs.exists(destination.getParent()):
            fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"Could not move {self} to {target}")

    def create_folder(self, temporary: bool = False) -> None:
        """Create this directory, failing if it exists. If ``temporary``, it is deleted when the application exits."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(f"{self} already exists")
        fs.mkdirs(path)
        if temporary:
            fs.deleteOnExit(path)


class UniqueFolder(Location):
    """A randomly named directory. It holds only this run's data, so it is the only location that supports deletion."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, parent / uuid.uuid4().hex)

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)


PathLike = str | os.PathLike | Location
