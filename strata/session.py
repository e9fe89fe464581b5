"""Session settings the claim jobs rely on, and the shared work folder.

The jobs never build their own cluster session: callers pass one in.  What
the jobs need from it is a UTC session clock (day and month buckets are UTC)
and a shared folder, named by ``spark.checkpoint.dir``, for staged writes,
stream checkpoints and lineage cuts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a claims job expects; applied by ``configure`` where still unset.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC and enable adaptive execution."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def require_utc(spark: SparkSession) -> None:
    """Day and month buckets of claims are UTC; pin the session clock."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set ``key`` for what is started inside the block only."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    Named by ``spark.checkpoint.dir``.  Where that is unset, a folder under
    ``spark.sql.warehouse.dir`` serves, unless it lies on one machine's disk
    while the executors run on others.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_runs"
        local_files = root.startswith(("file:", "/")) or "://" not in root
        if local_files and not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/strata-runs/{name}-{uuid.uuid4().hex[:12]}"
