"""Spark session helpers and the shared work folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package expects.  UTC keeps date and month
# buckets of timestamps independent of the machine's zone; AQE coalesces
# small shuffle partitions and splits skewed join partitions (one hub can
# hold a large share of all activity rows).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Has Spark delete the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_own_paths: set[str] = set()


def build_session(master: str | None = None, app_name: str = "hubsight",
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    The master and the number of shuffle partitions are left to the cluster's
    own configuration unless they are given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for intermediate tables.

    This is the folder named by ``spark.checkpoint.dir``.  A session on one
    machine may leave it unset and gets a fresh local folder; on a cluster a
    local folder would scatter the parts over the machines, so there the
    setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="hubsight-work-")
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared work folder."""
    path = f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _own_paths.add(path)
    return path


def file_system(spark: SparkSession, path: str):
    """Spark's file system for a path, and the path as that takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table now; only paths that ``new_work_path`` gave to this process are accepted."""
    _own_paths.remove(path)
    files, hadoop_path = file_system(spark, path)
    files.delete(hadoop_path, True)


def drop_at_exit(spark: SparkSession, path: str) -> None:
    """Have Spark's file system delete ``path``, a table this run wrote, when the application ends."""
    files, hadoop_path = file_system(spark, path)
    files.deleteOnExit(hadoop_path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for the queries that run inside the ``with`` block."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared work folder and read it back.

    The table is computed once, survives the loss of an executor, keeps the
    plans of later steps short, and is deleted when the application ends.
    Shuffle files that only served to compute it are deleted right away.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    drop_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
