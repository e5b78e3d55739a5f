"""Cluster file system utilities and shared scratch space for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

SCRATCH_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system that Spark can access."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether this file or directory exists."""
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        file_system, path = self._hadoop()
        return file_system.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        file_system, path = self._hadoop()
        return file_system.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def files(self) -> Iterator[tuple[str, str, int, int]]:
        """Recursively yield each file's URI, URL-encoded path, modification time (ms) and size.

        As in Spark's own scans, files and directories starting with '.' or '_' are skipped.
        """
        file_system, path = self._hadoop()
        pending_dirs = [path] if file_system.exists(path) else []
        while pending_dirs:
            for entry in file_system.listStatus(pending_dirs.pop()):
                uri = (entry_path := entry.getPath()).toString()
                if uri.rpartition("/")[2].startswith((".", "_")):
                    continue
                if entry.isDirectory():
                    pending_dirs.append(entry_path)
                else:
                    encoded_path = entry_path.toUri().getRawPath()
                    yield uri, encoded_path, entry.getModificationTime(), entry.getLen()

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order; the others stay in the JVM."""
        file_system, glob = (self / pattern)._hadoop()
        matches = file_system.globStatus(glob)
        return matches[-1].getPath().getName() if matches else None

    def create_folder(self) -> None:
        """Create this directory if it does not exist."""
        file_system, path = self._hadoop()
        file_system.mkdirs(path)

    def read_text(self) -> str:
        """Read this file as text. Intended for small metadata files."""
        file_system, path = self._hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a small metadata file, which must not already exist."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a small file, which must not already exist."""
        file_system, path = self._hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        file_system, path = self._hadoop()
        _, target_path = target._hadoop()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path):
            raise FileExistsError(target.uri)
        if not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use inside a task."""
    if ":" not in uri.partition("/")[0]:
        return fs.LocalFileSystem(), uri
    # Hadoop does not URL-encode its paths and uses the ``s3a`` scheme for S3.
    return fs.FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))


def create_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """A new folder in the shared space that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out, and then gets a temporary folder. On a cluster
    that folder would differ from machine to machine, so the job refuses to start.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SCRATCH_SETTING} to a folder that all executors share"
            )
        root = _local_scratch_folder()
    return Location(spark, root) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, so they survive executor loss."""
    spark = rows.sparkSession
    uri = create_scratch_location(spark, "intermediate").uri
    rows.write.parquet(uri)
    return spark.read.schema(rows.schema).parquet(uri)


@cache
def _local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="caremart-")
