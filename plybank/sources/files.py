"""Hadoop FileSystem helpers for marker files and directories (HDFS, object stores or local)."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is on HDFS or another store."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def children(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List the sorted names in `folder` that start with `prefix`; empty if `folder` is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(f"{prefix}*")
    return sorted(
        entry.getPath().getName() for entry in fs.listStatus(hadoop_path, glob_filter)
    )


def touch(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file (an empty marker by default) and its parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename the Spark part files in `folder`, replacing the suffix `old` with `new`."""
    fs, _ = _get_fs_and_path(spark, folder)
    for name in children(spark, folder, prefix="part-"):
        paths = (f"{folder}/{name}", f"{folder}/{name.removesuffix(old)}{new}")
        if not fs.rename(*(_get_fs_and_path(spark, path)[1] for path in paths)):
            raise OSError("could not rename {} to {}".format(*paths))


class ManagedFolder:
    """A directory with a unique random name; the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._spark = spark
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove_marker(self, name: str) -> None:
        """Delete a marker file from the directory."""
        self._file_system.delete(
            _get_fs_and_path(self._spark, f"{self.path}/{name}")[1], False
        )

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._file_system.deleteOnExit(self._location)
