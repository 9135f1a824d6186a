"""Spark session settings and the shared work folder.

Jobs that write tables (saved state, subsets, quarantines, streaming sinks)
write under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting, so that lost executors and restarted jobs see
the same files. The folder is read from the session; this module never invents
one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time, adaptive execution with skew
# splitting for the hot keys the landing tables carry, and Arrow for the one
# pandas pass.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "marquee",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: a machine-local fallback would lose
    state when an executor or the driver moves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().conf().get("spark.checkpoint.dir", "")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output and checkpoints")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder and return it."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/marquee/{name}-{uuid.uuid4().hex[:12]}"
