"""Single files that tasks write to storage which all executors share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` as Spark itself reads it: without a scheme it lies in the session's default file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; Spark's names for S3 (s3a, s3n) are understood."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """A stream to a file that gets its name once it is whole, so tasks that fail or run twice leave one good file."""
    files, path = file_system(uri)
    folder, _, name = path.rpartition("/")
    files.create_dir(folder)
    temporary = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    try:
        with files.open_output_stream(temporary, compression=None) as out:
            yield out
    except BaseException:
        files.delete_file(temporary)
        raise
    files.move(temporary, path)
