"""Headcounts that merge: one stored sketch per agency, fiscal year and borough answers every total over them.

A sketch remembers which identities it has seen, not how many, so someone who works in two boroughs counts once in their
total. Small groups are counted exactly; the error of large ones is below 1% in most rows and stays within 5%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.schemas import IDENTITY_COLUMNS
from paylake.sources.sinks import commit_folder, committed_batches, new_batch_path

GROUP_COLUMNS = ["agency_name", "fiscal_year", "work_location_borough"]
#: Binary logarithm of a sketch's registers; the standard error is about 1.04 / sqrt(registers), here 0.8%.
_SKETCH_BITS = 14


def headcount_sketches(records: DataFrame) -> DataFrame:
    """Record count and employee sketch of every agency, fiscal year and borough that has records."""
    # The checksum skips nulls, so missing start dates are equal.
    return records.groupBy(*GROUP_COLUMNS).agg(
        F.count("*").alias("record_count"), F.hll_sketch_agg(F.xxhash64(*IDENTITY_COLUMNS), _SKETCH_BITS).alias("employees"))


def add_headcounts(records: DataFrame, root: str) -> None:
    """Add a delivery of records to the store at ``root``. Records stored earlier are not read again."""
    folder = new_batch_path(root)
    headcount_sketches(records).write.parquet(f"{folder}/sketches")
    commit_folder(records.sparkSession, folder)


def read_headcounts(spark: SparkSession, root: str) -> DataFrame:
    """The stored sketches of all deliveries; a group has one row per delivery that held records of it."""
    stored = committed_batches(spark, root)
    if not stored:
        raise FileNotFoundError(f"no headcounts under {root}")
    return spark.read.parquet(*[f"{folder}/sketches" for folder in stored])


def headcount_totals(stored: DataFrame) -> DataFrame:
    """Records and estimated employees for every choice of agency, fiscal year and borough, down to the grand total.

    A column that a total doesn't tell apart is null."""
    return stored.cube(*GROUP_COLUMNS).agg(
        F.sum("record_count").alias("record_count"), F.hll_sketch_estimate(F.hll_union_agg("employees")).alias("approx_headcount"))
