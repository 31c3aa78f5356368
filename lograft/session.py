"""Session helpers: a tuned SparkSession, the shared checkpoint folder and
fresh work folders below it.

Jobs that cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared by all
executors (HDFS, S3, a network mount); only a local-mode session without the
setting gets a private folder made here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def build_session(app_name: str = "lograft", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoint files of data no longer referenced are removed by Spark.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext or from ``spark.checkpoint.dir``.  When neither
    is set, a local-mode session gets a private folder; on a cluster that is an
    error, since a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is unset; point it at a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="lograft-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint folder (not yet created)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lograft/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, so later reads reuse the rows.

    Used where numbering depends on physical partitioning and must not be
    recomputed differently after an executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make ``lograft`` importable in the Python workers of pandas stages.

    The package is zipped once per SparkContext and added with
    ``addPyFile``; Spark copies it to every executor.
    """
    if getattr(spark.sparkContext, "_lograft_shipped", False):
        return
    import shutil

    target = tempfile.mkdtemp(prefix="lograft-pkg-")
    archive = shutil.make_archive(os.path.join(target, "lograft"), "zip",
                                  os.path.dirname(_PACKAGE_DIR), "lograft")
    spark.sparkContext.addPyFile(archive)
    spark.sparkContext._lograft_shipped = True
