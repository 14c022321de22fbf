"""Session and shared-storage helpers.

Jobs that must cut a long lineage or publish intermediate tables write them
under the folder the cluster names in ``spark.checkpoint.dir``: a folder all
executors share, so the data outlives any single executor. Only a local
session may fall back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Scratch folders named by this process, the only ones it may remove.
_named: set[str] = set()


def build_session(app_name: str = "tablewright", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    Adaptive execution re-plans joins at run time from measured sizes, merges
    small shuffle partitions and splits skewed ones, which the jobs here rely
    on for hot keys. Streaming state lives on disk, not in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context). When
    neither is set and the session runs in local mode, a private temporary
    folder is created and registered; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tablewright-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/tablewright/{name}-{uuid.uuid4().hex[:12]}"
    _named.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_path` named in this process, once nothing reads it any more."""
    if path not in _named:
        raise ValueError(f"{path} was not made by this run")
    _named.discard(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set options of the session for the jobs started inside, and put back what was there."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def unique_name(prefix: str) -> str:
    """A catalog-safe name that does not clash with earlier runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
