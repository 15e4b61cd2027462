"""What deliveries of the extract add: further fiscal years for the cleaned table, and the new rows of every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.plans.cleaning import clean_payroll_extract, clean_rows, clean_year_filter, run_clean_job
from paylake.plans.records import clean_text_second_pass
from paylake.schemas import CLEANED_COLUMNS, FISCAL_YEAR_RANGE, IDENTITY_COLUMNS, STUDY_YEARS
from paylake.sources.sinks import latest_snapshot, read_snapshot, write_snapshot


def backfill_fiscal_years(extract: DataFrame, cleaned_root: str) -> DataFrame:
    """Add the extract's other fiscal years to the cleaned table; returns each agency's pay by year and its change.

    The new snapshot takes the study years as the table has them (cleaning them first if there is no table yet) and all
    other years from the extract, so a rerun replaces the added years."""
    spark = extract.sparkSession
    if latest_snapshot(spark, cleaned_root) is None:
        run_clean_job(extract, cleaned_root)
    kept = read_snapshot(spark, cleaned_root).where(F.col("fiscal_year").isin(*STUDY_YEARS)).select(*CLEANED_COLUMNS)
    others = [year for year in range(FISCAL_YEAR_RANGE[0], FISCAL_YEAR_RANGE[1] + 1) if year not in STUDY_YEARS]
    path = write_snapshot(kept.unionByName(clean_payroll_extract(extract, others)), cleaned_root, partition_by=["fiscal_year"])
    return yearly_pay(spark.read.parquet(path))


def yearly_pay(cleaned: DataFrame) -> DataFrame:
    """Records, compensation and overtime per agency and fiscal year, with the change from the year before."""
    total = lambda column: F.sum(column).cast("decimal(24,2)").alias(column)
    years = cleaned.groupBy(F.coalesce("agency_name", F.lit("UNKNOWN")).alias("agency_name"), "fiscal_year").agg(
        F.count("*").alias("record_count"), total("total_compensation"), total("total_overtime_paid"))
    before = Window.partitionBy("agency_name").orderBy("fiscal_year").rangeBetween(-1, -1)
    change = lambda column: (F.col(column) - F.first(column).over(before)).cast("decimal(24,2)")
    return years.select("*", change("total_compensation").alias("compensation_change"),
                        change("total_overtime_paid").alias("overtime_change"))


def agency_staff_turnover(extract: DataFrame) -> DataFrame:
    """Per agency and fiscal year: employees, how many of them joined since the year before and left before the next,
    and overtime pay.

    An employee joins where the agency has no record of them in the year before; whoever comes back after a gap joins
    again. Both counts are null next to a year without any records of the agency."""
    records = clean_text_second_pass(clean_payroll_extract(extract, range(FISCAL_YEAR_RANGE[0], FISCAL_YEAR_RANGE[1] + 1)))
    employed = records.groupBy("agency_name", *IDENTITY_COLUMNS, "fiscal_year").agg(F.sum("total_overtime_paid").alias("paid"))
    in_year = lambda keys, step: F.count("*").over(Window.partitionBy("agency_name", *keys).orderBy("fiscal_year").rangeBetween(step, step))
    employed = employed.withColumns({"before": in_year(IDENTITY_COLUMNS, -1), "after": in_year(IDENTITY_COLUMNS, 1)})
    years = employed.groupBy("agency_name", "fiscal_year").agg(
        F.count("*").alias("employee_count"), F.count_if(F.col("before") == 0).alias("joined"), F.count_if(F.col("after") == 0).alias("left"),
        F.sum("paid").cast("decimal(24,2)").alias("total_overtime_paid"))
    return years.select(
        "agency_name", "fiscal_year", "employee_count", F.when(in_year([], -1) > 0, F.col("joined")).alias("joined_count"),
        F.when(in_year([], 1) > 0, F.col("left")).alias("left_count"), "total_overtime_paid",
        (F.col("total_overtime_paid").cast("double") / F.col("employee_count")).alias("overtime_per_employee"))


def reconcile_landing_batches(extract: DataFrame) -> DataFrame:
    """Per landing batch: rows delivered, rows of the study years, and how many of those no earlier batch had delivered.

    A cleaned row belongs to the batch that landed it first."""
    delivered = extract.groupBy("extract_batch").agg(F.count("*").alias("delivered_rows"))
    kept = clean_year_filter(extract).groupBy("extract_batch").agg(F.count("*").alias("kept_rows"))
    landed = clean_rows(extract, keep=("loaded_at", "extract_batch"))
    distinct = landed.groupBy(*CLEANED_COLUMNS).agg(F.min(F.struct("loaded_at", "extract_batch")).alias("first"))
    new = distinct.groupBy(F.col("first.extract_batch").alias("extract_batch")).agg(
        F.count("*").alias("new_rows"), F.sum("total_compensation").alias("new_compensation"),
        F.sum("total_overtime_paid").alias("new_overtime_paid"))
    parts = delivered.unionByName(kept, allowMissingColumns=True).unionByName(new, allowMissingColumns=True)
    total = lambda column, kind: F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)
    return parts.groupBy("extract_batch").agg(
        total("delivered_rows", "bigint"), total("kept_rows", "bigint"), total("new_rows", "bigint"),
        (F.coalesce(F.sum("kept_rows"), F.lit(0)) - F.coalesce(F.sum("new_rows"), F.lit(0))).alias("repeated_rows"),
        total("new_compensation", "decimal(24,2)"), total("new_overtime_paid", "decimal(24,2)"))
