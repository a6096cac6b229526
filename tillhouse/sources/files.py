"""File operations missing from the Spark API, for any file system that Spark is configured to read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def literal_path(location: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``root``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self.path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self.system = self.path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, location: str) -> bool:
        return self.system.exists(self.path(location))

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the relative paths under ``directory`` that match a glob pattern."""
        statuses = (
            self.system.globStatus(self.path(f"{literal_path(directory)}/{pattern}"))
            or []
        )
        return [
            "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for status in statuses
        ]

    def move(self, location: str, destination: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        self.system.mkdirs(self.path(destination).getParent())
        if self.exists(destination) or not self.system.rename(
            self.path(location), self.path(destination)
        ):
            raise FileExistsError(f"{destination} was written by someone else")

    def read_text(self, location: str) -> str:
        stream = self.system.open(self.path(location))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self.path(self.path(location).getParent(), f"_{uuid.uuid4().hex}")
        stream = self.system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path.toString(), location)
