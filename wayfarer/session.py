"""Session-level helpers: where a job may write its intermediate tables and models."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Folders this process created with run_dir; only below them may a write replace files.
_MADE: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write models, checkpoints and staged tables below it, so that every executor
    (and a restarted driver) sees the same files. When the setting is missing, a
    local session gets a fresh folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below :func:`shared_dir` for one run of job ``name``."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def made_here(path: str) -> bool:
    """Whether ``path`` lies in a folder this process created, so replacing it deletes nothing else."""
    path = path.rstrip("/")
    return any(path == d or path.startswith(d + "/") for d in _MADE)


def write_mode(path: str) -> str:
    """``overwrite`` inside this process's own folders, otherwise refuse to replace existing data."""
    return "overwrite" if made_here(path) else "errorifexists"


@contextmanager
def preferring(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Setting ``name`` is ``value`` for what starts inside, unless the session has a value of its own."""
    free = spark.conf.get(name, None) is None
    if free:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if free:
            spark.conf.unset(name)


def attempt_name() -> str:
    """A fresh, time-ordered folder name for one write attempt."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that holds it, the cluster's own if it names none."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toString()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path``, sorted, in whatever file system holds it; none if it is missing."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(where):
        return []
    return sorted(f.getPath().getName() for f in files.listStatus(where) if f.isDirectory())


def finished(spark: SparkSession, path: str) -> bool:
    """Whether Spark finished writing the table at ``path``."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)
