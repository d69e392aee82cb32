"""Session construction and the shared work folder used for lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "reelstats", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write below it, so
    the data survives the loss of any executor. On a cluster it must be set;
    a local-mode session without one gets a private folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstats-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(e.g. spark.sparkContext.setCheckpointDir('hdfs:///tmp/reelstats'))")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder path below the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` written once below the shared checkpoint folder and read back from there.

    For inputs that several branches or iterations reuse: they are computed
    once, and a lost executor re-reads them instead of recomputing the lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
