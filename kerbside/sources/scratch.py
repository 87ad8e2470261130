"""Scratch space for intermediate results, on shared storage that survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scope: ContextVar[files.TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, setting it on the SparkContext if needed.

    Only a local session may leave it unconfigured, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="kerbside-")
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, deleted when `scratch_scope` or Spark exits."""
    scope = _scope.get()
    if scope:
        return f"{scope.path}/{uuid.uuid4().hex}"
    return files.TemporaryFolder(spark, get_shared_folder(spark)).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a `with` block's scratch tables on exit. Results must be written out before then."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back, to avoid recomputation.

    Downstream steps can prune columns, and the planner sees the actual size instead of an estimate.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark)
    frame.write.mode("append").options(**files.WRITE_OPTIONS).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Create an eager, reliable checkpoint of a DataFrame, preserving its partitioning.

    It has less startup overhead than `materialize`, so prefer it for aggregated results.
    """
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame in a `with` block, for iterative fitting. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
