"""Session settings and shared storage locations.

Jobs never pick a machine-local folder: durable state (streaming checkpoints,
lineage cuts, landing areas) lives under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are designed for. ``build_session`` applies them; a supplied
#: session keeps its own.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cadence", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job state: ``spark.checkpoint.dir`` if the
    cluster names one. On a single machine it defaults to ``<warehouse>/_checkpoints``."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable location; returns it."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def new_state_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's durable state under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Write the rows under :func:`checkpoint_root` and read them back: what follows does not
    repeat the work, and Spark knows their real size when it plans joins."""
    path = new_state_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
