"""File system helpers for the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from forkline.settings import is_local, unless_set

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def _open(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under the folder that match a glob pattern, or an empty list if the folder does not exist."""
    file_system, glob = _open(spark, f"{escape_glob(folder)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _open(spark, path)
    return file_system.isFile(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core within the context. By default, Spark launches a task per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return unless_set(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def shared_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forkline-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage, deleted when the application or enclosing `scratch_scope` exits."""
    folder = f"{shared_root(spark)}/forkline-{uuid.uuid4().hex}"
    file_system, path = _open(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    created_folders = _scoped_paths.get()
    if created_folders is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch folders created in this context, so long-running streams do not accumulate them."""
    created_folders: list[str] = []
    token = _scoped_paths.set(created_folders)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in created_folders:
            file_system, path = _open(spark, folder)
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)
