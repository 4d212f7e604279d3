"""Session helpers: a sensible local session and the shared work folder for written tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "tableshift",
                  shuffle_partitions: int | None = None, config: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and UTC as the session time zone.

    On a cluster pass ``master=None`` and let the launcher decide; ``shuffle_partitions`` should then be
    sized so that one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (config or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written intermediate tables.

    Read from the session (``spark.checkpoint.dir``). Only when it is unset, a folder under the
    session's warehouse directory (shared storage on a cluster) is named and recorded on the session.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            root = f"{warehouse}/_tableshift_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


_recorders: list[list[str]] = []


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root, unique to one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/tableshift-{purpose}-{uuid.uuid4().hex[:12]}"
    for made in _recorders:
        made.append(path)
    return path


@contextmanager
def recorded_work_dirs() -> Iterator[list[str]]:
    """Gather the folders that :func:`new_work_dir` names meanwhile, to remove them once they have served."""
    made: list[str] = []
    _recorders.append(made)
    try:
        yield made
    finally:
        _recorders[:] = [r for r in _recorders if r is not made]


def remove_work_dirs(spark: SparkSession, made: Iterable[str]) -> None:
    """Delete folders gathered by :func:`recorded_work_dirs`; no frame may read them any more."""
    for path in made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffles(spark: SparkSession) -> None:
    """From now on, let each query of the session drop its shuffle files when it ends, not when memory runs short.

    A frame computed again shuffles again.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)

