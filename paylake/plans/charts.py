"""Data behind the report charts (rendering is left to the reader of the published CSVs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.agg import double_avg
from paylake.functions.labels import LABEL_REPLACEMENTS, display_label
from paylake.sources.sinks import write_csv_folder


def display_labels(records: DataFrame, replacements: dict[str, str] = LABEL_REPLACEMENTS) -> DataFrame:
    """One row per distinct agency or title name with its chart label."""
    names = records.select(F.col("agency_name").alias("name")).union(
        records.select(F.col("title_description").alias("name"))).distinct()
    return names.select("name", display_label(F.col("name"), replacements).alias("label"))


def chart_top_agencies_overtime(records: DataFrame, limit: int = 10) -> DataFrame:
    agg = records.groupBy("agency_name").agg(F.sum("total_overtime_paid").alias("total_overtime_spending"))
    top = agg.orderBy(F.desc("total_overtime_spending"), "agency_name").limit(limit)
    return top.select("agency_name", display_label("agency_name").alias("label"), "total_overtime_spending")


def chart_reliance_percent(records: DataFrame, min_records: int = 100, limit: int = 10) -> DataFrame:
    agg = (records.groupBy("agency_name").agg(
        F.sum("regular_gross_paid").alias("total_regular_gross_paid"),
        F.sum("total_overtime_paid").alias("total_overtime_paid"), F.count("*").alias("_n"))
        .where((F.col("_n") >= min_records) & (F.col("total_regular_gross_paid") > 0))
        .withColumn("overtime_percent", F.lit(100.0) * F.col("total_overtime_paid").cast("double")
                    / F.col("total_regular_gross_paid").cast("double")))
    top = agg.orderBy(F.desc("overtime_percent"), "agency_name").limit(limit)
    return top.select("agency_name", display_label("agency_name").alias("label"), "total_regular_gross_paid",
                      "total_overtime_paid", "overtime_percent")


def chart_top_agencies_compensation(records: DataFrame, limit: int = 10) -> DataFrame:
    agg = records.groupBy("agency_name").agg(F.sum("total_compensation").alias("total_compensation_spending"))
    top = agg.orderBy(F.desc("total_compensation_spending"), "agency_name").limit(limit)
    return top.select("agency_name", display_label("agency_name").alias("label"), "total_compensation_spending")


def chart_year_trend_billions(records: DataFrame) -> DataFrame:
    agg = records.groupBy("fiscal_year").agg(
        (F.sum("total_compensation").cast("double") / F.lit(1e9)).alias("total_compensation_billions"),
        (F.sum("total_overtime_paid").cast("double") / F.lit(1e9)).alias("total_overtime_billions"))
    return agg.orderBy("fiscal_year")


def chart_title_avg_overtime(records: DataFrame, min_records: int = 100, limit: int = 10) -> DataFrame:
    agg = (records.where(F.col("total_overtime_paid") > 0).groupBy("title_description").agg(
        F.count("*").alias("payroll_record_count"), double_avg("total_overtime_paid").alias("avg_overtime_paid"))
        .where(F.col("payroll_record_count") >= min_records))
    top = agg.orderBy(F.desc("avg_overtime_paid"), "title_description").limit(limit)
    return top.select("title_description", display_label("title_description").alias("label"),
                      "payroll_record_count", "avg_overtime_paid")


CHARTS = {
    "top_agencies_overtime": chart_top_agencies_overtime,
    "reliance_percent": chart_reliance_percent,
    "top_agencies_compensation": chart_top_agencies_compensation,
    "year_trend_billions": chart_year_trend_billions,
    "title_avg_overtime": chart_title_avg_overtime,
}


def publish_chart_data(records: DataFrame, out_dir: str) -> DataFrame:
    """Write the five charts' data as headered CSV folders under ``out_dir``; returns one row per chart
    with its row count and folder. Chart results are top-k or per-year rows, so one file each."""
    spark = records.sparkSession
    rows = []
    for name, build in CHARTS.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        rows.append((name, write_csv_folder(build(records).coalesce(1), path), path))
    return spark.createDataFrame(rows, "chart string, row_count bigint, path string")
