"""Spark session settings and shared storage locations.

Jobs never pick machine-local folders on a cluster: scratch data (checkpoints,
written datasets of registered jobs) lives under the cluster's
``spark.checkpoint.dir`` or under ``spark.playmart.work.dir``. When neither is
configured it goes under ``spark.sql.warehouse.dir``, which executors share too.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings the library relies on; every one is a standard Spark option.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}

WORK_DIR_CONF = "spark.playmart.work.dir"


def build_session(master: str | None = None, app_name: str = "playmart",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder; one under the warehouse if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    shared = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/playmart-checkpoints"
    log.warning("spark.checkpoint.dir is unset; using %s", shared)
    sc.setCheckpointDir(shared)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for datasets written by registered jobs."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/playmart-work"


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, never-used folder under the work dir for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the work dir and read it back.

    Used where several steps need the same rows: they are computed once, lost
    executors only cause files to be read again, and the planner knows the size.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
