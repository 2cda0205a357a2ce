"""Driver-side helpers for shared scratch space and small files on any file system that Spark supports."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="verdance-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder URI under the shared scratch directory."""
    return f"{resolve_uri_prefix(spark, get_scratch_root(spark))}{label}-{uuid.uuid4().hex[:12]}"


def resolve_uri_prefix(spark: SparkSession, root: str) -> str:
    """Return ``root`` as a fully qualified URI with a trailing slash, so paths resolve identically in every task."""
    if not re.match(r"[a-z][a-z0-9+.-]*:", root):
        fs, hadoop_path = _open(spark, root)
        root = fs.makeQualified(hadoop_path).toString()
    return root if root.endswith("/") else f"{root}/"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or folder, or 0 if the path does not exist."""
    fs, hadoop_path = _open(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _open(spark, folder)
    return (
        sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URIs of the files and folders matching a glob pattern. Supports ``*`` and ``{a,b}``."""
    fs, hadoop_path = _open(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the path's file system supports native concatenation, as HDFS does."""
    fs, hadoop_path = _open(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    """Natively concatenate ``parts`` into a new file in the same folder. The source files may be deleted."""
    (fs, hadoop_path), sc = _open(spark, path), spark.sparkContext
    source_paths = sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, part in enumerate(parts):
        source_paths[i] = _open(spark, part)[1]
    fs.create(hadoop_path, False).close()
    fs.concat(hadoop_path, source_paths)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _open(spark, path)
    _, temp_path = _open(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _open(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the cluster's connectors and credentials."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
