"""Helpers for small metadata files on any file system that Spark supports."""

import json
import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._made: set[str] = set()
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Fully qualify the path, because the catalog resolves relative paths against its warehouse directory.
        self.path = self._files.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        matches = (
            self._files.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON file."""
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        target_path = self._at(name)
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self / name} exists already; is another job writing here?"
            )
        self._made.add(name)

    def new_name(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def rename_own(self, name: str, new_name: str) -> None:
        """Rename a subfolder created by this instance to its final name."""
        if name not in self._made or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"could not rename {self / name}")
        self._made.remove(name)

    def discard_own(self, name: str) -> None:
        """Delete a file or subfolder only if this instance created it."""
        if name in self._made:
            self._files.delete(self._at(name), True)
            self._made.remove(name)

    def discard_all_own(self) -> None:
        """Delete all files and subfolders created by this instance."""
        for name in list(self._made):
            self.discard_own(name)

    def _at(self, name: str):
        return self._hadoop_path(self / name)
