"""Business questions answered on the star layout.

Each question groups or filters the facts first, cuts to the rows of the answer, and joins dimensions to those rows
only, so the large side never takes part in a join. Top-k cuts use ``orderBy().limit()``; the group key is the last
sort column so equal values cut deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.agg import exact_avg, round_to
from paylake.plans.star import Star

MONEY_SUM = "decimal(24,2)"
MONEY_AVG = "decimal(18,2)"
HOURS_SUM = "decimal(20,2)"
RATIO4 = "decimal(20,4)"


def agency_overtime_spend(star: Star, limit: int = 15) -> DataFrame:
    """Top agencies by total overtime paid, with average overtime per record and record count."""
    agg = star.facts.groupBy(*star.by("agencies")).agg(
        round_to(F.sum("total_overtime_paid"), 2, MONEY_SUM).alias("total_overtime_spending"),
        round_to(exact_avg("total_overtime_paid"), 2, MONEY_AVG).alias("avg_overtime_paid"),
        F.count("*").alias("payroll_record_count"),
    )
    top = agg.orderBy(F.desc("total_overtime_spending"), *star.by("agencies")).limit(limit)
    return star.named(top, "agencies").orderBy(F.desc("total_overtime_spending"), "agency_name").select(
        "agency_name", "total_overtime_spending", "avg_overtime_paid", "payroll_record_count")


def agency_overtime_reliance(star: Star, min_records: int = 100, limit: int = 15) -> DataFrame:
    """Top agencies by overtime relative to regular gross pay, among agencies with enough records."""
    agg = (star.facts.groupBy(*star.by("agencies")).agg(
        F.sum("regular_gross_paid").alias("_gross"), F.sum("total_overtime_paid").alias("_ot"),
        F.count("*").alias("_n"))
        .where((F.col("_n") >= min_records) & (F.col("_gross") > 0))
        .select(*star.by("agencies"),
                round_to(F.col("_gross"), 2, MONEY_SUM).alias("total_regular_gross_paid"),
                round_to(F.col("_ot"), 2, MONEY_SUM).alias("total_overtime_paid"),
                round_to(F.col("_ot") / F.col("_gross"), 4, RATIO4).alias("overtime_to_regular_pay_ratio")))
    top = agg.orderBy(F.desc("overtime_to_regular_pay_ratio"), *star.by("agencies")).limit(limit)
    return star.named(top, "agencies").orderBy(F.desc("overtime_to_regular_pay_ratio"), "agency_name").select(
        "agency_name", "total_regular_gross_paid", "total_overtime_paid", "overtime_to_regular_pay_ratio")


def agency_total_compensation(star: Star, limit: int = 15) -> DataFrame:
    """Top agencies by total compensation, with estimated distinct employees and averages."""
    agg = star.facts.groupBy(*star.by("agencies")).agg(
        F.count_distinct(star.employee).alias("estimated_employee_count"),
        F.count("*").alias("payroll_record_count"),
        round_to(F.sum("total_compensation"), 2, MONEY_SUM).alias("total_compensation_spending"),
        round_to(exact_avg("total_compensation"), 2, MONEY_AVG).alias("avg_total_compensation"),
    )
    top = agg.orderBy(F.desc("total_compensation_spending"), *star.by("agencies")).limit(limit)
    return star.named(top, "agencies").orderBy(F.desc("total_compensation_spending"), "agency_name").select(
        "agency_name", "estimated_employee_count", "payroll_record_count", "total_compensation_spending",
        "avg_total_compensation")


def fiscal_year_spend(star: Star) -> DataFrame:
    """Total and average compensation and overtime per fiscal year (every year present)."""
    agg = star.facts.groupBy(*star.by("fiscal_years")).agg(
        round_to(F.sum("total_compensation"), 2, MONEY_SUM).alias("total_compensation_spending"),
        round_to(F.sum("total_overtime_paid"), 2, MONEY_SUM).alias("total_overtime_spending"),
        round_to(exact_avg("total_compensation"), 2, MONEY_AVG).alias("avg_total_compensation"),
        round_to(exact_avg("total_overtime_paid"), 2, MONEY_AVG).alias("avg_overtime_paid"),
    )
    return star.named(agg, "fiscal_years").orderBy("fiscal_year").select(
        "fiscal_year", "total_compensation_spending", "total_overtime_spending", "avg_total_compensation",
        "avg_overtime_paid")


def title_avg_overtime(star: Star, min_records: int = 100, limit: int = 15) -> DataFrame:
    """Top titles by average overtime paid among titles with enough records and positive overtime."""
    agg = (star.facts.groupBy(*star.by("job_titles")).agg(
        F.count("*").alias("payroll_record_count"),
        F.count_distinct(star.employee).alias("estimated_employee_count"),
        F.sum("total_overtime_paid").alias("_ot"),
        round_to(exact_avg("total_overtime_paid"), 2, MONEY_AVG).alias("avg_overtime_paid"),
        round_to(exact_avg("overtime_hours"), 2, MONEY_AVG).alias("avg_overtime_hours"))
        .where((F.col("payroll_record_count") >= min_records) & (F.col("_ot") > 0))
        .withColumn("total_overtime_paid", round_to(F.col("_ot"), 2, MONEY_SUM)))
    top = agg.orderBy(F.desc("avg_overtime_paid"), *star.by("job_titles")).limit(limit)
    return star.named(top, "job_titles").orderBy(F.desc("avg_overtime_paid"), "title_description").select(
        "title_description", "payroll_record_count", "estimated_employee_count", "total_overtime_paid",
        "avg_overtime_paid", "avg_overtime_hours")


def title_avg_compensation_annual(star: Star, min_records: int = 100, limit: int = 15) -> DataFrame:
    """Top annual-salary titles by average total compensation, with average base and pay beyond base."""
    agg = (star.facts.where(F.col("pay_basis") == "PER ANNUM").groupBy(*star.by("job_titles")).agg(
        round_to(exact_avg("base_salary"), 2, MONEY_AVG).alias("avg_base_salary"),
        round_to(exact_avg("total_compensation"), 2, MONEY_AVG).alias("avg_total_compensation"),
        round_to(exact_avg(F.col("total_compensation") - F.col("base_salary")), 2, MONEY_AVG)
        .alias("avg_extra_compensation"),
        F.count("*").alias("payroll_record_count"))
        .where(F.col("payroll_record_count") >= min_records))
    top = agg.orderBy(F.desc("avg_total_compensation"), *star.by("job_titles")).limit(limit)
    return star.named(top, "job_titles").orderBy(F.desc("avg_total_compensation"), "title_description").select(
        "title_description", "avg_base_salary", "avg_total_compensation", "avg_extra_compensation",
        "payroll_record_count")


def high_overtime_records(star: Star, min_overtime: int = 50000, limit: int = 25) -> DataFrame:
    """Records with the largest overtime pay among those paid at least ``min_overtime`` with hours."""
    fact = star.numbered_facts.where(
        (F.col("total_overtime_paid") >= min_overtime) & (F.col("overtime_hours") > 0))
    top = fact.orderBy(F.desc("total_overtime_paid"), "payroll_record_id").limit(limit)
    return star.named(top, "agencies", "job_titles", "work_locations").orderBy(
        F.desc("total_overtime_paid"), "payroll_record_id").select(
        "payroll_record_id", "agency_name", "title_description", "work_location_borough", "base_salary",
        "regular_gross_paid", "overtime_hours", "total_overtime_paid", "total_compensation")


def employee_overtime_rank(star: Star, limit: int = 25) -> DataFrame:
    """Employee, agency and title combinations with the largest total overtime (years together)."""
    agg = (star.facts.groupBy(*star.by("employees", "agencies", "job_titles")).agg(
        F.sum("total_overtime_paid").alias("_ot"), F.sum("overtime_hours").alias("_hours"),
        F.count("*").alias("payroll_record_count"))
        .where(F.col("_ot") > 0))
    top = agg.orderBy(F.desc("_ot"), *star.by("employees", "agencies", "job_titles")).limit(limit)
    named = star.named(top, "employees", "agencies", "job_titles")
    return named.orderBy(F.desc("_ot"), "employee_id", "agency_name", "title_description").select(
        "employee_id", "first_name", "last_name", "middle_initial", "agency_start_date", "agency_name",
        "title_description", round_to(F.col("_ot"), 2, MONEY_SUM).alias("total_overtime_paid"),
        round_to(F.col("_hours"), 2, HOURS_SUM).alias("total_overtime_hours"), "payroll_record_count")


def agency_overtime_per_employee(star: Star, min_employees: int = 100, limit: int = 15) -> DataFrame:
    """Top agencies with enough estimated employees by overtime pay per estimated employee."""
    agg = (star.facts.groupBy(*star.by("agencies")).agg(
        F.count_distinct(star.employee).alias("estimated_employee_count"),
        F.sum("total_overtime_paid").alias("_ot"), F.sum("overtime_hours").alias("_hours"))
        .where(F.col("estimated_employee_count") >= min_employees))
    per = lambda c: round_to(F.col(c) / F.col("estimated_employee_count").cast("decimal(20,0)"), 2, MONEY_AVG)
    agg = agg.select(*star.by("agencies"), "estimated_employee_count",
                     round_to(F.col("_ot"), 2, MONEY_SUM).alias("total_overtime_paid"),
                     round_to(F.col("_hours"), 2, HOURS_SUM).alias("total_overtime_hours"),
                     per("_ot").alias("overtime_pay_per_estimated_employee"),
                     per("_hours").alias("overtime_hours_per_estimated_employee"))
    top = agg.orderBy(F.desc("overtime_pay_per_estimated_employee"), *star.by("agencies")).limit(limit)
    return star.named(top, "agencies").orderBy(
        F.desc("overtime_pay_per_estimated_employee"), "agency_name").select(
        "agency_name", "estimated_employee_count", "total_overtime_paid", "total_overtime_hours",
        "overtime_pay_per_estimated_employee", "overtime_hours_per_estimated_employee")


def low_overtime_rate_records(star: Star, limit: int = 25) -> DataFrame:
    """Annual-salary records whose overtime hourly rate falls furthest below 1.5x their regular rate."""
    f = star.numbered_facts.where(
        (F.col("regular_hours") >= 100) & (F.col("overtime_hours") >= 10) & (F.col("regular_gross_paid") > 0)
        & (F.col("total_overtime_paid") > 0) & (F.col("pay_basis") == "PER ANNUM"))
    # ot / oh < 1.5 * rg / rh  <=>  ot * rh < 1.5 * rg * oh  (all positive): exact, no division.
    f = f.where(F.col("total_overtime_paid") * F.col("regular_hours")
                < F.lit(1.5).cast("decimal(2,1)") * F.col("regular_gross_paid") * F.col("overtime_hours"))
    reg = F.col("regular_gross_paid") / F.col("regular_hours")
    ot = F.col("total_overtime_paid") / F.col("overtime_hours")
    ratio = (F.col("total_overtime_paid") * F.col("regular_hours")) / (
        F.lit(1.5).cast("decimal(2,1)") * F.col("overtime_hours") * F.col("regular_gross_paid"))
    f = f.withColumn("actual_to_expected_overtime_ratio", round_to(ratio, 4, "decimal(18,4)"))
    top = f.orderBy("actual_to_expected_overtime_ratio", "payroll_record_id").limit(limit)
    named = star.named(top, "employees", "agencies", "job_titles")
    return named.orderBy("actual_to_expected_overtime_ratio", "payroll_record_id").select(
        "payroll_record_id", "employee_id", "first_name", "last_name", "agency_name", "title_description",
        "pay_basis", "regular_hours", "overtime_hours", "regular_gross_paid", "total_overtime_paid",
        round_to(reg, 2, "decimal(18,2)").alias("estimated_regular_hourly_rate"),
        round_to(ot, 2, "decimal(18,2)").alias("actual_overtime_hourly_rate"),
        round_to(F.lit(1.5).cast("decimal(2,1)") * F.col("regular_gross_paid") / F.col("regular_hours"), 2, "decimal(18,2)").alias("estimated_expected_overtime_rate"),
        "actual_to_expected_overtime_ratio")
