"""Utilities for small files on any Hadoop-compatible file system, and for shared scratch directories."""

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

from jobmart.errors import ConfigurationError
from jobmart.session import is_local_mode


class SharedPath:
    """A path on HDFS, an object store or the local disk, depending on its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._path_class(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this exact path."""
        return self._fs.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches at least one file or directory."""
        return bool(self._fs.globStatus(self._path))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern, or None."""
        matches = self._fs.globStatus(
            self._path_class(glob_escaped(self._uri), pattern)
        )
        # Hadoop returns the matches sorted by name.
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a small file, overwriting any existing contents."""
        stream = self._fs.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create a small file atomically. Return False if the path already exists."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        temp_path.write_text(text)
        return not self.exists() and self._fs.rename(temp_path._path, self._path)

    def temporary_folder(self) -> "SharedPath":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"jobmart-{uuid.uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure that ``DataFrame.checkpoint`` has a directory shared by all executors, and return its path.

    The directory is configured by ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="jobmart-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> SharedPath:
    """Create a shared scratch directory that is deleted when the application exits."""
    return SharedPath(spark, ensure_checkpoint_dir(spark)).temporary_folder()
