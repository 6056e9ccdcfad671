"""Direct file I/O from Spark tasks, in a folder shared by all executors.

Each task attempt writes to a unique file name, and Spark records the names returned by successful
attempts in the folder's *manifest*. Readers only open files listed in the manifest, so partial
files from a lost executor are never read, and nothing has to be renamed or deleted.
"""

import os
import re
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from plybank.session import get_shuffle_partitions


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = re.fullmatch(r"(?:(\w+):(//[^/]*)?)?(.*)", uri).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(path)
    file_system, root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{authority}/"
    )
    return file_system, root.rstrip("/") + path


def unique_file_name(stem: str, suffix: str) -> str:
    """Return a file name that is unique across task attempts."""
    return f"{stem}-{uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    """Create a file and return an uncompressed output stream for it."""
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def write_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Write and return a manifest with one row per output `file`. Fails if it already exists."""
    files_df.write.parquet(f"{folder}/manifest")
    return read_manifest(files_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest and add each file's full `path`."""
    files_df = spark.read.parquet(f"{folder}/manifest")
    return files_df.withColumn("path", concat(lit(f"{folder}/"), "file"))


def manifest_table(folder: str) -> pa.Table:
    """Read a folder's manifest as an Arrow table, without a Spark session."""
    file_system, path = _resolve_uri(f"{folder}/manifest")
    return pq.read_table(path, filesystem=file_system)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the `path` of every file whose name matches a glob, without opening it."""
    reader = spark.read.format("binaryFile")
    files_df = reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    return files_df.select("path")


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing across all tasks, since each small row represents a whole file."""
    return files_df.repartition(get_shuffle_partitions(files_df.sparkSession))
