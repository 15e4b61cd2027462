"""Questions asked of both layouts, and the parity check between them.

Each question is written once over a flat view of the records; the layout only decides how that
view is reached: on the published star by joining the fact to the dimensions it needs, on the
nested layout by projecting struct fields. Records that no layout was built from yet are read as they are. Outputs are unrounded (exact decimal sums, double
averages and ratios), so the two layouts can be compared row for row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from paylake.functions.agg import double_avg
from paylake.plans.nested import flatten
from paylake.plans.star import Star
from paylake.schemas import DIMENSIONS

_NAME_TABLES = {natural: table for table, _, natural in DIMENSIONS}


def star_view(star: Star, columns: list[str]) -> DataFrame:
    """Facts with the named dimension attributes (only the dimensions asked for are joined). Where no employee has an
    id yet, employee_id holds the identity."""
    facts = star.named(star.facts, *[_NAME_TABLES[c] for c in columns if c in _NAME_TABLES])
    return facts.select(*[star.employee.alias(c) if c == "employee_id" else F.col(c) for c in columns])


def nested_view(nested: DataFrame, columns: list[str]) -> DataFrame:
    return flatten(nested, columns)


def view(layout, columns: list[str]) -> DataFrame:
    return star_view(layout, columns) if isinstance(layout, Star) else nested_view(layout, columns)


def underpaid_count(layout) -> DataFrame:
    v = view(layout, ["overtime_hours", "base_salary", "total_overtime_paid"])
    kept = v.where((F.col("overtime_hours") > 0) & (F.col("base_salary") > 0)).where(
        F.col("total_overtime_paid") * F.lit(2080)
        < F.lit(1.5).cast("decimal(2,1)") * F.col("base_salary") * F.col("overtime_hours"))
    return kept.agg(F.count("*").alias("count"))


def top_overtime_records(layout, limit: int = 25) -> DataFrame:
    v = view(layout, ["employee_id", "agency_name", "total_overtime_paid"])
    order = [F.desc("total_overtime_paid"), "agency_name", "employee_id"]
    top = v.where(F.col("total_overtime_paid") > 0).orderBy(*order).limit(limit)
    if isinstance(layout, Star) and layout.records is not None:
        top = layout.named(top.select("employee_id.*", "agency_name", "total_overtime_paid"), "employees")
    return top.select("employee_id", "agency_name", "total_overtime_paid").orderBy(*order)


def agency_hours_per_head(layout) -> DataFrame:
    v = view(layout, ["agency_name", "employee_id", "overtime_hours"])
    agg = v.groupBy("agency_name").agg(F.sum("overtime_hours").alias("total_ot_hours"),
                                       F.count_distinct("employee_id").alias("headcount"))
    return agg.withColumn("ot_hours_per_employee", F.col("total_ot_hours").cast("double") / F.col("headcount")) \
        .orderBy(F.desc("ot_hours_per_employee"), "agency_name")


def title_avg_overtime_no_floor(layout, limit: int = 15) -> DataFrame:
    v = view(layout, ["title_description", "total_overtime_paid"]).where(F.col("total_overtime_paid") > 0)
    agg = v.groupBy("title_description").agg(double_avg("total_overtime_paid").alias("avg_ot_pay"),
                                             F.count("*").alias("headcount"))
    return agg.orderBy(F.desc("avg_ot_pay"), "title_description").limit(limit)


def agency_ot_spend(layout, limit: int = 15) -> DataFrame:
    v = view(layout, ["agency_name", "employee_id", "total_overtime_paid"])
    agg = v.groupBy("agency_name").agg(F.sum("total_overtime_paid").alias("total_ot_paid"),
                                       F.count_distinct("employee_id").alias("headcount"))
    return agg.orderBy(F.desc("total_ot_paid"), "agency_name").limit(limit)


def agency_ot_ratio(layout, limit: int = 15) -> DataFrame:
    v = view(layout, ["agency_name", "total_overtime_paid", "regular_gross_paid"])
    agg = (v.groupBy("agency_name").agg(F.sum("total_overtime_paid").alias("total_ot_paid"),
                                        F.sum("regular_gross_paid").alias("total_regular_gross"))
           .where(F.col("total_regular_gross") > 0)
           .withColumn("ot_to_regular_ratio",
                       F.col("total_ot_paid").cast("double") / F.col("total_regular_gross").cast("double")))
    return agg.orderBy(F.desc("ot_to_regular_ratio"), "agency_name").limit(limit)


def year_spend(layout) -> DataFrame:
    v = view(layout, ["fiscal_year", "employee_id", "regular_gross_paid", "total_overtime_paid",
                      "total_compensation"])
    agg = v.groupBy("fiscal_year").agg(
        F.sum("regular_gross_paid").alias("total_regular_gross"),
        F.sum("total_overtime_paid").alias("total_ot_paid"),
        F.sum("total_compensation").alias("total_compensation"),
        F.count_distinct("employee_id").alias("headcount"))
    return agg.orderBy("fiscal_year")


def title_avg_compensation_floor10(layout, min_records: int = 10, limit: int = 15) -> DataFrame:
    v = view(layout, ["title_description", "total_compensation", "base_salary"]).where(
        F.col("total_compensation") > 0)
    agg = (v.groupBy("title_description").agg(
        double_avg("total_compensation").alias("avg_total_compensation"),
        double_avg("base_salary").alias("avg_base_salary"), F.count("*").alias("headcount"))
        .where(F.col("headcount") >= min_records))
    return agg.orderBy(F.desc("avg_total_compensation"), "title_description").limit(limit)


def agency_comp_per_head(layout) -> DataFrame:
    v = view(layout, ["agency_name", "employee_id", "total_compensation", "total_overtime_paid"])
    agg = v.groupBy("agency_name").agg(
        F.sum("total_compensation").alias("total_compensation"),
        F.sum("total_overtime_paid").alias("total_ot_paid"),
        F.count_distinct("employee_id").alias("headcount"))
    agg = agg.withColumn("compensation_per_employee",
                         F.col("total_compensation").cast("double") / F.col("headcount"))
    return agg.orderBy(F.desc("total_compensation"), "agency_name")


def agency_ot_total(layout, limit: int = 15) -> DataFrame:
    v = view(layout, ["agency_name", "total_overtime_paid"])
    agg = v.groupBy("agency_name").agg(F.sum("total_overtime_paid").alias("total_ot_paid"))
    return agg.orderBy(F.desc("total_ot_paid"), "agency_name").limit(limit)


def agency_ot_reliance(layout, limit: int = 15) -> DataFrame:
    """The same ranking under the name that the index comparison reports it by."""
    return agency_ot_ratio(layout, limit)


def year_comp_ot(layout) -> DataFrame:
    v = view(layout, ["fiscal_year", "total_compensation", "total_overtime_paid"])
    return v.groupBy("fiscal_year").agg(F.sum("total_compensation").alias("total_compensation"),
                                        F.sum("total_overtime_paid").alias("total_ot_paid")).orderBy("fiscal_year")


def high_compensation_summary(layout, threshold: int = 200000) -> DataFrame:
    v = view(layout, ["total_compensation"]).where(F.col("total_compensation") >= threshold)
    return v.agg(F.count("*").alias("record_count"),
                 (F.sum("total_compensation").cast("double") / F.nullif(F.count("*"), F.lit(0)))
                 .alias("avg_compensation"),
                 F.sum("total_compensation").alias("total_compensation"))


# Questions timed on both layouts, in the order they are reported.
PAIRED_QUESTIONS = {
    "underpaid_count": underpaid_count,
    "top_overtime_records": top_overtime_records,
    "agency_hours_per_head": agency_hours_per_head,
    "title_avg_ot": title_avg_overtime_no_floor,
    "agency_ot_spend": agency_ot_spend,
    "agency_ot_ratio": agency_ot_ratio,
    "year_spend": year_spend,
    "title_avg_comp": title_avg_compensation_floor10,
    "agency_comp_per_head": agency_comp_per_head,
    "agency_ot_total": agency_ot_total,
    "agency_ot_reliance": agency_ot_reliance,
    "year_comp_ot": year_comp_ot,
    "high_compensation_summary": high_compensation_summary,
}

# Columns whose values are surrogate ids with an open assignment; left out of the comparison.
OPEN_ID_COLUMNS = {"employee_id", "payroll_record_id"}


def comparable(df: DataFrame) -> DataFrame:
    """Drop open ids; round money (decimals) to 2 and ratios (doubles) to 6 places."""
    cols = []
    for f in df.schema.fields:
        if f.name in OPEN_ID_COLUMNS:
            continue
        if isinstance(f.dataType, DecimalType):
            cols.append(F.round(F.col(f.name), 2).alias(f.name))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.round(F.col(f.name), 6).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def parity_row(name: str, star_answer: DataFrame, nested_answer: DataFrame) -> DataFrame:
    """Compare two answers as multisets in one aggregation: rows are tagged by side, grouped by their
    full value, and every value contributes |star count - nested count| unmatched rows."""
    s = comparable(star_answer)
    n = comparable(nested_answer)
    cols = s.columns
    tagged = s.withColumn("_s", F.lit(1)).withColumn("_n", F.lit(0)).unionByName(
        n.select(*cols).withColumn("_s", F.lit(0)).withColumn("_n", F.lit(1)))
    per_value = tagged.groupBy(*cols).agg(F.sum("_s").alias("s"), F.sum("_n").alias("n"))
    return per_value.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("star_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("nested_rows"),
        F.coalesce(F.sum(F.abs(F.col("s") - F.col("n"))), F.lit(0)).cast("bigint").alias("mismatched_rows"),
    ).select(F.lit(name).alias("question"), "star_rows", "nested_rows", "mismatched_rows")


def layout_parity(star: Star, nested: DataFrame) -> DataFrame:
    """One row per paired question: row counts on each layout and rows not matched one-for-one."""
    rows = [parity_row(name, q(star), q(nested)) for name, q in PAIRED_QUESTIONS.items()]
    return reduce(DataFrame.unionByName, rows)
