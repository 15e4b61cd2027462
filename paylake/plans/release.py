"""A payroll release: the cleaned table, the star and the nested records of one raw extract, published as one unit.

All layouts of a release lie in one folder, and readers take only folders with a commit marker, which is written last.
A release that stops, breaks a check or whose layouts disagree is never seen, and the earlier one stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators.identity import identity_struct
from paylake.plans.checks import CheckFailed
from paylake.plans.cleaning import clean_payroll_extract
from paylake.plans.nested import build_nested, flatten
from paylake.plans.publish import write_checked_star
from paylake.plans.records import clean_text_second_pass
from paylake.plans.star import Star
from paylake.schemas import FACT_TABLE
from paylake.sources.raw import with_extract_names
from paylake.sources.sinks import commit_folder, latest_snapshot, new_snapshot_path

_MONEY = ["total_compensation", "total_overtime_paid"]
_FIGURES = ["record_count", "employee_count", *_MONEY]


def publish_payroll_release(extract: DataFrame, root: str) -> DataFrame:
    """Clean a raw extract, build both layouts from it and publish all three as the newest release under ``root``.

    Returns the control totals: for each stage (cleaned, star, nested) and fiscal year the records, the distinct employees
    and the exact sums of compensation and overtime, each read from the table that the stage wrote. The release is refused
    if the star breaks a key or reference, or if the stages differ in any figure. Repeated rows of the extract count once."""
    spark, folder = extract.sparkSession, new_snapshot_path(root)
    cleaned = _written(clean_payroll_extract(with_extract_names(extract)), f"{folder}/cleaned")
    records = clean_text_second_pass(cleaned)
    star = write_checked_star(Star(records), f"{folder}/star")
    dimensions = {name: table for name, table in star.tables().items() if name != FACT_TABLE}
    nested = _written(build_nested(Star(records, dimensions)), f"{folder}/nested")

    by_year = star.payroll_records.join(star.fiscal_years, "fiscal_year_id", "left")
    flat = flatten(nested, ["fiscal_year", "employee_id", *_MONEY])
    totals = _written(reduce(DataFrame.unionByName, [
        _control_totals("cleaned", records, identity_struct()),
        _control_totals("star", by_year, F.col("employee_id")),
        _control_totals("nested", flat, F.col("employee_id")),
    ]).coalesce(1), f"{folder}/totals")
    assert_equal_totals(totals)
    commit_folder(spark, folder)
    return totals


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _control_totals(stage: str, rows: DataFrame, employee: Column) -> DataFrame:
    # Employees are counted over (year, employee) groups: a large year is spread over many tasks.
    people = rows.groupBy("fiscal_year", employee.alias("employee")).agg(
        F.count("*").alias("records"), *[F.sum(c).alias(c) for c in _MONEY])
    return people.groupBy("fiscal_year").agg(
        F.sum("records").alias("record_count"), F.count("employee").alias("employee_count"),
        *[F.sum(c).cast("decimal(24,2)").alias(c) for c in _MONEY],
    ).select(F.lit(stage).alias("stage"), "fiscal_year", *_FIGURES)


def assert_equal_totals(totals: DataFrame) -> None:
    """Refuse a release whose three stages don't agree in every figure of every fiscal year."""
    alike = totals.groupBy("fiscal_year", *_FIGURES).agg(F.count_distinct("stage").alias("stages"))
    differing = sorted({str(row["fiscal_year"]) for row in alike.where("stages < 3").select("fiscal_year").collect()})
    if differing:
        raise CheckFailed(f"release refused, the stages' totals differ in fiscal years {', '.join(differing)}")


def read_release(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the newest release: ``cleaned``, ``nested``, ``totals`` or ``star/<name>``."""
    folder = latest_snapshot(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no published release under {root}")
    return spark.read.parquet(f"{folder}/{table}")
