"""Nested layout: one record per payroll row with a compensation sub-record and name snapshots.

The nested record carries the surrogate ids of the star plus copies of the names it points to, so
questions read ``agency_snapshot.agency_name`` directly instead of joining a dimension; Parquet
prunes nested fields down to the leaves a question reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.identity import identity_struct
from paylake.plans.star import Star
from paylake.schemas import MEASURE_COLUMNS
from paylake.sources.sinks import write_snapshot


def build_nested(star: Star) -> DataFrame:
    """Nested records from the star's dimensions and the second-pass records (no row loop)."""
    return _nest(star.with_keys(star.records), "employee_id", "agency_id", "title_id", "location_id")


def nested_for_counts(records: DataFrame) -> DataFrame:
    """Nested records for questions that count employees but return no id: the identity stands for the employee id,
    and no dimension is built."""
    return _nest(records, identity_struct().alias("employee_id"))


def _nest(records: DataFrame, *ids) -> DataFrame:
    return records.select(
        *ids, "fiscal_year", "leave_status",
        F.struct(*[F.col(c) for c in MEASURE_COLUMNS]).alias("compensation"),
        F.struct("agency_name").alias("agency_snapshot"),
        F.struct("title_description").alias("title_snapshot"),
        F.struct("work_location_borough").alias("location_snapshot"),
    )


def nested_load_check(nested: DataFrame) -> DataFrame:
    """Record count, records without an employee id, and the sorted distinct fiscal years.

    Counts are first taken per fiscal year (a distributed aggregate), then the few per-year rows are
    summed and their years listed."""
    per_year = nested.groupBy("fiscal_year").agg(
        F.count("*").alias("n"), F.count_if(F.col("employee_id").isNull()).alias("missing"))
    return per_year.agg(
        F.sum("n").cast("bigint").alias("record_count"),
        F.sum("missing").cast("bigint").alias("missing_employee_count"),
        F.sort_array(F.collect_list("fiscal_year")).alias("fiscal_years"))


def write_nested(nested: DataFrame, root: str) -> str:
    """Replace the published nested collection with a new snapshot (partitioned by fiscal year)."""
    return write_snapshot(nested, root, partition_by=["fiscal_year"])


def flatten(nested: DataFrame, columns: list[str]) -> DataFrame:
    """Project nested fields to flat column names (a projection, no join)."""
    sources = {
        "agency_name": "agency_snapshot.agency_name",
        "title_description": "title_snapshot.title_description",
        "work_location_borough": "location_snapshot.work_location_borough",
    }
    exprs = []
    for c in columns:
        if c in sources:
            exprs.append(F.col(sources[c]).alias(c))
        elif c in MEASURE_COLUMNS:
            exprs.append(F.col(f"compensation.{c}").alias(c))
        else:
            exprs.append(F.col(c))
    return nested.select(*exprs)
