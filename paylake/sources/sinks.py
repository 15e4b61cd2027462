"""Writers.

Published tables are written as snapshots: every build goes to a new folder under the table's root,
``<root>/v=<stamp>-<id>``, and a build becomes visible only when Spark's job commit has written its
``_SUCCESS`` marker. Readers take the newest committed snapshot, so a stopped or failed build never
shows up as a partial or doubled table, a rerun simply publishes a newer snapshot, and nothing written
earlier is deleted by the job.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylake.session import new_run_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _committed_snapshots(spark: SparkSession, root: str) -> list[str]:
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed snapshot under ``root``, or None."""
    names = _committed_snapshots(spark, root)
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def _new_folder(root: str, kind: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{kind}={stamp}-{uuid.uuid4().hex[:8]}"


def new_snapshot_path(root: str) -> str:
    """A new folder for a version that replaces the table, or set of tables, at ``root``."""
    return _new_folder(root, "v")


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``root``; returns the snapshot path."""
    path = new_snapshot_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet work table in a fresh folder under the shared checkpoint folder and read it
    back. This cuts lineage like ``checkpoint()``, fixes the rows for every later use, and survives lost
    executors; writing columnar Parquet once is cheaper than checkpointing serialized rows."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed snapshot of the table at ``root``."""
    path = latest_snapshot(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(path)


def write_csv_folder(df: DataFrame, path: str) -> int:
    """Write a result as a headered CSV folder (one file per task; callers coalesce small results). Returns the number
    of rows, counted while they are written: text may hold line breaks, so lines of the files don't tell it."""
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("header", True).csv(path)
    return written.get["rows"]


def new_batch_path(root: str) -> str:
    """A new folder for rows to be appended to the tables at ``root``."""
    return _new_folder(root, "b")


def commit_folder(spark: SparkSession, path: str) -> None:
    """Make a snapshot or batch that consists of several tables visible to readers, all at once."""
    fs, folder, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), False).close()


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("b="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(f"{root.rstrip('/')}/{name}")
    return sorted(out)
