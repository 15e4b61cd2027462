"""Clean the payroll extract as it lands, batch after batch, and keep running overtime totals.

Landed extract files are read with ``readStream`` (oldest first, ``maxFilesPerTrigger`` per micro-batch) and cleaned
exactly as the batch cleaning job does. ``dropDuplicates`` remembers every cleaned row by its SHA-256 in its state store, on
disk, so a micro-batch looks up its own rows only and reads nothing that was written before. ``foreachBatch`` then writes the new
rows to ``<target>/batch-<id>/attempt-<uuid>`` (sorted by fiscal year, so Parquet statistics skip other years), and
their per-(fiscal year, agency) count and sums to ``<totals>/batch-<id>/attempt-<uuid>``.

The stream's checkpoint replays an unfinished micro-batch with the same files and the same memory of earlier rows. The
replay writes the same rows as another attempt, and readers take exactly one committed attempt per batch, so a restart
neither loses nor doubles rows or totals.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylake.plans.cleaning import clean_rows
from paylake.schemas import CLEANED_COLUMNS, STUDY_YEARS
from paylake.sources.sinks import _fs

TOTALS_COLUMNS = ["fiscal_year", "agency_name", "record_count", "total_overtime_paid", "total_overtime_hours"]


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch-{batch_id:012d}"


def _committed_attempts(spark: SparkSession, root: str) -> list[str]:
    """One committed attempt folder per batch (the first in name order)."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    chosen = []
    for status in sorted(fs.listStatus(hroot), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch-")):
            continue
        attempts = sorted(a.getPath().getName() for a in fs.listStatus(status.getPath())
                          if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if attempts:
            chosen.append(f"{root.rstrip('/')}/{name}/{attempts[0]}")
    return chosen


def _read_attempts(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _cleaned_schema(spark: SparkSession) -> StructType:
    return clean_rows(spark.createDataFrame([], _extract_schema())).schema


def _extract_schema() -> StructType:
    from paylake.schemas import RAW_DATA_COLUMNS, RAW_LANDING_COLUMNS
    fields = ", ".join(f"{c} string" for c in RAW_DATA_COLUMNS + RAW_LANDING_COLUMNS[:1])
    return StructType.fromDDL(f"{fields}, loaded_at timestamp")


def _totals_schema() -> StructType:
    return StructType.fromDDL("fiscal_year int, agency_name string, record_count bigint, "
                              "total_overtime_paid decimal(24,2), total_overtime_hours decimal(20,2)")


def write_new_rows(rows: DataFrame, batch_id: int, target_root: str, totals_root: str) -> None:
    """Write a micro-batch's new rows, then their totals. The rows are always run through once, also in a replay: that
    is what brings the memory of rows seen up to date."""
    attempt = f"attempt-{uuid.uuid4().hex}"
    written = f"{_batch_dir(target_root, batch_id)}/{attempt}"
    rows.sortWithinPartitions("fiscal_year").write.mode("errorifexists").parquet(written)
    write_totals(_read_attempts(rows.sparkSession, [written], rows.schema), f"{_batch_dir(totals_root, batch_id)}/{attempt}")


def write_totals(rows: DataFrame, path: str) -> None:
    rows.groupBy("fiscal_year", "agency_name").agg(
        F.count("*").alias("record_count"),
        F.sum("total_overtime_paid").cast("decimal(24,2)").alias("total_overtime_paid"),
        F.sum("overtime_hours").cast("decimal(20,2)").alias("total_overtime_hours")
    ).write.mode("errorifexists").parquet(path)


# Totals and shares follow from a row's other values, so they tell no rows apart.
DERIVED_COLUMNS = ["total_compensation", "overtime_pay_share", "total_hours", "overtime_hours_share"]


def row_digest() -> Column:
    """The SHA-256 of a cleaned row's values: 32 bytes to remember instead of several hundred."""
    # Cleaned texts hold no separator controls (they count as white space), so these two keep values and nulls apart.
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\x1e")) for c in CLEANED_COLUMNS if c not in DERIVED_COLUMNS]
    return F.unhex(F.sha2(F.concat_ws("\x1f", *values), 256))


# The memory of rows seen is kept on the executors' disks, and only its changes go to the checkpoint.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM never compiles a method of more than 8,000 bytes, and cleaning a row in one generated method takes twice that.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def run_clean_stream(spark: SparkSession, landing_glob: str, target_root: str, totals_root: str,
                     checkpoint_location: str, max_files_per_trigger: int = 1, years=STUDY_YEARS) -> None:
    """Process every landed file not yet processed, micro-batch by micro-batch, then stop."""
    landed = (spark.readStream.schema(_extract_schema()).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_glob))
    cleaned = clean_rows(landed, years).withColumn("row_digest", row_digest())
    stream = (cleaned.dropDuplicates(["row_digest"]).drop("row_digest").writeStream
              .foreachBatch(lambda rows, batch_id: write_new_rows(rows, batch_id, target_root, totals_root))
              .option("checkpointLocation", checkpoint_location)
              .trigger(availableNow=True))
    # Files of a delivery are alike, and those of the study years take the most work: small tasks spread them over all cores.
    conf = STREAM_CONF | {"spark.sql.files.minPartitionNum": str(8 * spark.sparkContext.defaultParallelism)}
    earlier = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        # Files are dealt to tasks by the settings that hold while the stream runs.
        stream.start().awaitTermination()
    finally:
        for key, value in earlier.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_stream_cleaned(spark: SparkSession, target_root: str) -> DataFrame:
    """The cleaned table the stream has written: one committed attempt per micro-batch."""
    return _read_attempts(spark, _committed_attempts(spark, target_root), _cleaned_schema(spark)).select(
        *CLEANED_COLUMNS)


def read_stream_totals(spark: SparkSession, totals_root: str) -> DataFrame:
    """Running overtime totals per fiscal year and agency: the sum of every micro-batch's increment."""
    deltas = _read_attempts(spark, _committed_attempts(spark, totals_root), _totals_schema())
    return deltas.groupBy("fiscal_year", "agency_name").agg(
        F.sum("record_count").cast("bigint").alias("record_count"),
        F.sum("total_overtime_paid").cast("decimal(24,2)").alias("total_overtime_paid"),
        F.sum("total_overtime_hours").cast("decimal(20,2)").alias("total_overtime_hours"))
