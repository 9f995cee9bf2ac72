"""File system helpers for operations that Spark's readers and writers do not cover.

They use the Hadoop FileSystem API, so they accept any path that Spark accepts.
"""

import re
import secrets
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the relative path and size of each file at or under a path or glob."""
    fs, pattern = _resolve_path(spark, path)
    stack = [(None, status) for status in fs.globStatus(pattern) or ()]
    while stack:
        parent, status = stack.pop()
        relative_path = (parent or "") + status.getPath().getName()
        if status.isDirectory():
            prefix = "" if parent is None else f"{relative_path}/"
            stack += ((prefix, child) for child in fs.listStatus(status.getPath()))
        else:
            yield relative_path, status.getLen()


def file_stream_options(files_per_batch: int | None) -> dict[str, object]:
    """Return file stream options that stop Spark ignoring files a week older than the newest."""
    rate_limit = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    return {"maxFileAge": "3650000d", **rate_limit}


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def unique_attempt_options() -> dict[str, int]:
    """Return a random attempt ID option so an append cannot commit a killed job's output."""
    return {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)}


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it if the block succeeds.

    On error, the directory is kept for recovery or debugging. This is the only place where the
    library deletes files directly.
    """
    temp_dir = f"{parent}/tillroll-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    yield temp_dir
    fs.delete(hadoop_path, True)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
