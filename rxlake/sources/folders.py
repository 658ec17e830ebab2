"""File and directory utilities for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog and readers resolve it identically."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Return whether the glob pattern matches a non-hidden file or a directory containing one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or []:
        files = fs.listFiles(status.getPath(), True)
        while files.hasNext():
            if not files.next().getPath().getName().startswith(("_", ".")):
                return True
    return False


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """List sorted entry names, skipping those Spark hides. A missing directory yields ``[]``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


class TemporaryFolder:
    """A uniquely named directory created under ``parent`` and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._system, self._located = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._located)
        self._system.deleteOnExit(self._located)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._located, True)
        self._system.cancelDeleteOnExit(self._located)
