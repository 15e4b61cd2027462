"""Parquet tables of a payroll data folder: ``<base>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def numbered_rows(spark: SparkSession, base_dir: str, name: str, id_col: str) -> DataFrame:
    """A table with ``id_col``, numbering its rows from 1 by file and by place in the file.

    The numbers belong to the stored rows: they stay the same in every run and under every filter, and nothing is
    sorted or written for them. The joined side has one row per file, a list that Spark holds to plan the scan anyway."""
    placed = read_table(spark, base_dir, name).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = placed.groupBy("_file").agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("_file", F.coalesce(earlier, F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_file").withColumn(
        id_col, F.col("_start") + F.col("_place") + 1).drop("_file", "_place", "_start")


def read_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw payroll extract: every data column text, plus extract_batch and loaded_at."""
    return read_table(spark, base_dir, "payroll_extract")


def read_cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, typed payroll records (20 columns)."""
    return read_table(spark, base_dir, "payroll_cleaned")


def read_known_agencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "known_agencies")


def read_known_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "known_titles")


def read_known_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "known_employees")
