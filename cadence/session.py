"""Session settings the library relies on, and where it may write its own tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Epoch conversions and day boundaries are computed in UTC.
SESSION_TIME_ZONE = "UTC"

# Optional session setting naming a shared folder for the warehouse tables this library writes.
WAREHOUSE_CONF = "spark.cadence.warehouse.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on: UTC session time, adaptive execution, and JSON objects that
    may repeat a key."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session.  Only a local session without one gets a fresh folder of its
    own, so that tests and single-machine runs work; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_value = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        sc.setCheckpointDir(conf_value)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cadence-checkpoint-"))
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write the tables they maintain."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/cadence-warehouse"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{warehouse_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])
