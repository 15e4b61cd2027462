"""Business questions answered on the nested layout: the same DataFrame chains over struct fields,
with no join. Sums are exact decimals; averages and quotients are doubles of the exact sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.agg import double_avg

def agency():
    return F.col("agency_snapshot.agency_name")


def title():
    return F.col("title_snapshot.title_description")


def comp(field: str):
    return F.col(f"compensation.{field}")


def headcount():
    return F.count_distinct("employee_id")


def underpaid_overtime_records(nested: DataFrame) -> DataFrame:
    """Records whose overtime hourly rate is below 1.5x base salary over 2080 hours (no order)."""
    ot, hours, base = comp("total_overtime_paid"), comp("overtime_hours"), comp("base_salary")
    kept = nested.where((hours > 0) & (base > 0)).where(
        ot * F.lit(2080) < F.lit(1.5).cast("decimal(2,1)") * base * hours)  # exact: ot/h < base/2080*1.5
    # The filter above is exact; the reported rates are doubles.
    hourly = base.cast("double") / F.lit(2080.0)
    return kept.select(
        F.col("employee_id").cast("string").alias("employee_id"), agency().alias("agency_name"),
        title().alias("title"), base.alias("base_salary"), hours.alias("overtime_hours"),
        ot.alias("total_overtime_paid"), hourly.alias("hourly_rate"),
        (hourly * F.lit(1.5)).alias("expected_ot_rate"),
        (ot.cast("double") / hours.cast("double")).alias("actual_ot_rate"))


def title_avg_overtime_top10(nested: DataFrame, min_records: int = 100, limit: int = 10) -> DataFrame:
    agg = (nested.where(comp("total_overtime_paid") > 0).groupBy(title().alias("title_description"))
           .agg(F.count("*").alias("payroll_record_count"),
                double_avg(comp("total_overtime_paid")).alias("avg_overtime_paid"))
           .where(F.col("payroll_record_count") >= min_records))
    return agg.orderBy(F.desc("avg_overtime_paid"), "title_description").limit(limit)


def agency_overtime_hours_per_head(nested: DataFrame) -> DataFrame:
    agg = nested.groupBy(agency().alias("agency")).agg(
        F.sum(comp("overtime_hours")).cast("decimal(20,2)").alias("total_ot_hours"),
        F.sum(comp("total_overtime_paid")).alias("total_ot_paid"), headcount().alias("headcount"))
    return agg.withColumn("ot_hours_per_employee", F.col("total_ot_hours").cast("double") / F.col("headcount")) \
        .orderBy(F.desc("ot_hours_per_employee"), "agency")


def title_avg_overtime_paid(nested: DataFrame, min_records: int = 100) -> DataFrame:
    agg = (nested.where(comp("total_overtime_paid") > 0).groupBy(title().alias("title"))
           .agg(double_avg(comp("total_overtime_paid")).alias("avg_ot_pay"),
                F.sum(comp("total_overtime_paid")).alias("total_ot_pay"), F.count("*").alias("headcount"))
           .where(F.col("headcount") >= min_records))
    return agg.orderBy(F.desc("avg_ot_pay"), "title")


def agency_overtime_headcount(nested: DataFrame) -> DataFrame:
    agg = nested.groupBy(agency().alias("agency")).agg(
        F.sum(comp("total_overtime_paid")).alias("total_ot_paid"), headcount().alias("headcount"))
    return agg.orderBy(F.desc("total_ot_paid"), "agency")


def agency_overtime_ratio(nested: DataFrame) -> DataFrame:
    agg = (nested.groupBy(agency().alias("agency")).agg(
        F.sum(comp("total_overtime_paid")).alias("total_ot_paid"),
        F.sum(comp("regular_gross_paid")).alias("total_regular_gross"))
        .where(F.col("total_regular_gross") > 0))
    agg = agg.withColumn("ot_to_regular_ratio",
                         F.col("total_ot_paid").cast("double") / F.col("total_regular_gross").cast("double"))
    return agg.orderBy(F.desc("ot_to_regular_ratio"), "agency")


def fiscal_year_spend_headcount(nested: DataFrame) -> DataFrame:
    agg = nested.groupBy("fiscal_year").agg(
        F.sum(comp("regular_gross_paid")).alias("total_regular_gross"),
        F.sum(comp("total_overtime_paid")).alias("total_ot_paid"),
        F.sum(comp("total_other_pay")).alias("total_other_pay"),
        F.sum(comp("total_compensation")).alias("total_compensation"), headcount().alias("headcount"))
    return agg.orderBy("fiscal_year")


def title_avg_compensation_positive(nested: DataFrame, min_records: int = 100) -> DataFrame:
    agg = (nested.where((comp("total_compensation") > 0) & (comp("pay_basis") == "PER ANNUM"))
           .groupBy(title().alias("title"))
           .agg(double_avg(comp("total_compensation")).alias("avg_total_compensation"),
                double_avg(comp("base_salary")).alias("avg_base_salary"),
                double_avg(comp("total_overtime_paid")).alias("avg_ot_paid"),
                F.count("*").alias("payroll_record_count"))
           .where(F.col("payroll_record_count") >= min_records))
    return agg.orderBy(F.desc("avg_total_compensation"), "title")


def agency_compensation_per_head(nested: DataFrame) -> DataFrame:
    agg = nested.groupBy(agency().alias("agency")).agg(
        F.sum(comp("total_compensation")).alias("total_compensation"),
        F.sum(comp("regular_gross_paid")).alias("total_regular_gross"),
        F.sum(comp("total_overtime_paid")).alias("total_ot_paid"),
        F.sum(comp("total_other_pay")).alias("total_other_pay"), headcount().alias("headcount"))
    agg = agg.withColumn("avg_compensation_per_employee",
                         F.col("total_compensation").cast("double") / F.col("headcount"))
    return agg.orderBy(F.desc("total_compensation"), "agency")
