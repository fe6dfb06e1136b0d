"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "costtrace",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    AQE re-plans joins at runtime (small aggregated sides become broadcasts
    once their real size is known; skewed partitions of sort-merge joins are
    split), and partition overwrite is dynamic so a district's rerun replaces
    only its own partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def joins_in_place(spark: SparkSession):
    """Until the block ends, tables that lie together by some of a join's keys are joined where they are.

    Otherwise Spark moves both by all of the keys, so wide rows that meet several tables are moved each time."""
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stage tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context).  Only a local session without either gets a fresh private
    folder; a cluster session must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="costtrace-"))
    return sc.getCheckpointDir().rstrip("/")


def new_subdir(spark: SparkSession, name: str) -> str:
    """A path under the working folder that no other run uses.

    Spark creates the folder when it writes there, on whatever store the
    working folder lies.
    """
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
