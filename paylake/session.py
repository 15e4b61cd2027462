"""Session helpers: building a local session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: AQE for runtime re-planning and skew splitting, UTC for dates.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # JVM case mapping for upper/lower: the same results for payroll text, without the per-value
    # cost of the ICU path (measured ~10x faster on the cleaning job).
    "spark.sql.icu.caseMappings.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (tests, benchmarks, small runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("paylake")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (required for checkpoints and work tables)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def published_root(spark: SparkSession, base_dir: str, table: str) -> str:
    """The one place where a table made from a data folder is published; every run adds a snapshot that replaces the last."""
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark).rstrip('/')}/paylake-published/{source}/{table}"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared root for one run's work tables."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark).rstrip('/')}/paylake-{purpose}/{stamp}-{uuid.uuid4().hex[:10]}"
