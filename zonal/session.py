"""Session construction and shared-storage helpers."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Folders that this process made under the shared folder; removed when it ends.
_run_folders: list[tuple[SparkSession, str]] = []


def build_session(master: str | None = None, app_name: str = "zonal",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _runs_in_one_process(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    Taken from the context's checkpoint directory or ``spark.checkpoint.dir``.
    A session whose driver and executors are one process may do without the
    setting and gets a temporary folder; any other session must name a folder
    that all executors share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _runs_in_one_process(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all "
                             "executors share; a machine-local folder would lose data")
        configured = tempfile.mkdtemp(prefix="zonal-checkpoints-")
    sc.setCheckpointDir(configured)
    made = sc.getCheckpointDir() or configured
    _run_folders.append((spark, made))
    return made


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared folder, removed when this process ends."""
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _run_folders.append((spark, path))
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Later steps then start from complete files instead of a long lineage, and
    survive the loss of any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_run_folders() -> None:
    """Delete the folders that this process made with ``scratch_path`` or ``shared_dir``."""
    while _run_folders:
        spark, path = _run_folders.pop()
        try:
            jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
        except Exception:  # the JVM has ended already; nothing can be removed any more
            return


atexit.register(remove_run_folders)
