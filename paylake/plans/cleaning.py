"""Cleaning the raw payroll extract into typed payroll records.

A few projections do all the per-row work (built-in functions, no UDF): missing-value words
become null, the study years are kept, text is normalized, money, hours and dates are parsed, totals
and shares derived. Exact duplicates are then removed with one ``distinct`` (a partial aggregate on
the map side first, so a heavily repeated row is collapsed before the shuffle).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.dates import clean_date, drop_placeholder, parse_date
from paylake.functions.numeric import clean_hours, clean_money, parse_number, safe_share, unmarked_money
from paylake.functions.text import clean_middle_initial, clean_text, fill_middle_initial, fill_text, na_to_null, plain_text, strip_ws
from paylake.schemas import (
    CLEANED_COLUMNS, HOURS_TYPE, MONEY_TYPE, NEGATIVE_CHECK_COLUMNS, PROFILE_NUMERIC_COLUMNS, STUDY_YEARS,
)
from paylake.sources.raw import with_extract_names
from paylake.sources.sinks import materialize, write_snapshot

# Raw source column of each cleaned text column.
TEXT_SOURCES = {
    "agency_name": "agency_name", "last_name": "last_name", "first_name": "first_name",
    "work_location_borough": "work_location_borough", "title_description": "title_description",
    "leave_status": "leave_status_as_of_june_30", "pay_basis": "pay_basis",
}
MONEY_SOURCES = {"base_salary": "base_salary", "regular_gross_paid": "regular_gross_paid",
                 "total_overtime_paid": "total_ot_paid", "total_other_pay": "total_other_pay"}
HOURS_SOURCES = {"regular_hours": "regular_hours", "overtime_hours": "ot_hours"}
CLEANED_TEXT = ["agency_name", "last_name", "first_name", "middle_initial", "work_location_borough",
                "title_description", "leave_status", "pay_basis"]


def fiscal_year_int(c: str = "fiscal_year"):
    """Fiscal year text read as an integer (white space around ignored); unreadable gives null."""
    return F.coalesce(F.col(c).try_cast("int"), strip_ws(c).try_cast("int"))


def clean_year_filter(extract: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Raw rows of the kept fiscal years, all columns unchanged."""
    return extract.where(fiscal_year_int().isin(list(years)))


def text_columns(extract: DataFrame) -> DataFrame:
    return extract.select(*[clean_text(src).alias(dst) for dst, src in TEXT_SOURCES.items()])


def middle_initial_column(extract: DataFrame) -> DataFrame:
    return extract.select(clean_middle_initial("mid_init").alias("middle_initial"))


def money_columns(extract: DataFrame) -> DataFrame:
    return extract.select(*[clean_money(src).alias(dst) for dst, src in MONEY_SOURCES.items()])


def hours_columns(extract: DataFrame) -> DataFrame:
    return extract.select(*[clean_hours(src).alias(dst) for dst, src in HOURS_SOURCES.items()])


def date_column(extract: DataFrame) -> DataFrame:
    return extract.select(clean_date("agency_start_date").alias("agency_start_date"))


def _totals():
    comp = (F.col("regular_gross_paid") + F.col("total_overtime_paid") + F.col("total_other_pay")).cast(MONEY_TYPE)
    hours = (F.col("regular_hours") + F.col("overtime_hours")).cast(HOURS_TYPE)
    return comp, hours


def derive_totals(extract: DataFrame) -> DataFrame:
    """total_compensation (base salary not included) and total_hours from the cleaned amounts."""
    amounts = extract.select(*[clean_money(s).alias(d) for d, s in MONEY_SOURCES.items()],
                             *[clean_hours(s).alias(d) for d, s in HOURS_SOURCES.items()])
    comp, hours = _totals()
    return amounts.select(comp.alias("total_compensation"), hours.alias("total_hours"))


def derive_shares(extract: DataFrame) -> DataFrame:
    """Overtime shares of pay and hours as doubles, 0 when the total is 0."""
    totals = extract.select(*[clean_money(s).alias(d) for d, s in MONEY_SOURCES.items()],
                            *[clean_hours(s).alias(d) for d, s in HOURS_SOURCES.items()])
    comp, hours = _totals()
    totals = totals.select("total_overtime_paid", "overtime_hours", comp.alias("total_compensation"),
                           hours.alias("total_hours"))
    return totals.select(safe_share(F.col("total_overtime_paid"), F.col("total_compensation")).alias("overtime_pay_share"),
                         safe_share(F.col("overtime_hours"), F.col("total_hours")).alias("overtime_hours_share"))


def clean_rows(extract: DataFrame, years=STUDY_YEARS, drop_negative: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows of the kept years before duplicate removal (20 columns, shares as doubles), with the
    columns in ``keep`` as they were delivered."""
    # A value is worked out in steps, each a projection of its own: an expression that uses another one twice computes it twice.
    plain = clean_year_filter(extract, years).select(
        fiscal_year_int().alias("fiscal_year"),
        *[plain_text(src).alias(dst) for dst, src in TEXT_SOURCES.items()],
        plain_text("mid_init").alias("middle_initial"),
        parse_date("agency_start_date").alias("agency_start_date"),
        *[unmarked_money(src).alias(dst) for dst, src in MONEY_SOURCES.items()],
        *[F.col(src).alias(dst) for dst, src in HOURS_SOURCES.items()],
        *keep,
    )
    typed = plain.withColumns({
        **{c: fill_text(c) for c in TEXT_SOURCES}, "middle_initial": fill_middle_initial("middle_initial"),
        "agency_start_date": drop_placeholder("agency_start_date"),
        **{c: parse_number(c, MONEY_TYPE) for c in MONEY_SOURCES}, **{c: parse_number(c, HOURS_TYPE) for c in HOURS_SOURCES},
    })
    if drop_negative:
        typed = drop_negative_rows(typed)
    comp, hours = _totals()
    typed = typed.withColumns({"total_compensation": comp, "total_hours": hours})
    typed = typed.withColumns({
        "overtime_pay_share": safe_share(F.col("total_overtime_paid"), F.col("total_compensation")),
        "overtime_hours_share": safe_share(F.col("overtime_hours"), F.col("total_hours")),
    })
    # The cleaned table is read back by a CSV reader: text now spelled as a missing-value word is null
    # there, and so is an empty middle initial. Apply the same here so every reader agrees.
    typed = typed.withColumns({c: na_to_null(F.col(c)) for c in CLEANED_TEXT})
    return typed.select(*CLEANED_COLUMNS, *keep)


def drop_negative_rows(df: DataFrame, columns: list[str] = NEGATIVE_CHECK_COLUMNS) -> DataFrame:
    """Rows where none of the amount and hours columns is below zero (zero and null are kept)."""
    negative = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in columns])
    return df.where(~negative)


def dedup_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row (all columns, null equal to null)."""
    return df.distinct()


def dedup_report(df: DataFrame) -> DataFrame:
    """rows_before, rows_after and rows_removed of exact duplicate removal, in one aggregation."""
    per_row = df.groupBy(*df.columns).count()
    return per_row.agg(F.sum("count").cast("bigint").alias("rows_before"),
                       F.count("*").cast("bigint").alias("rows_after")).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))


def clean_payroll_extract(extract: DataFrame, years=STUDY_YEARS, drop_negative: bool = False) -> DataFrame:
    """The cleaned payroll table: kept years, typed columns, no exact duplicates."""
    return dedup_exact(clean_rows(extract, years, drop_negative))


def negative_counts(rows: DataFrame, columns: list[str] = PROFILE_NUMERIC_COLUMNS) -> DataFrame:
    """Negative values per numeric column (corrections, reported rather than removed)."""
    counts = rows.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("negative_count"))
        for c in columns])).alias("r")).select("r.*")


def year_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("fiscal_year").agg(F.count("*").alias("row_count")).orderBy("fiscal_year")


def missing_start_dates(cleaned: DataFrame) -> DataFrame:
    return cleaned.agg(F.count_if(F.col("agency_start_date").isNull()).alias("missing_start_date"),
                       F.count("*").alias("total_rows"))


def run_clean_job(extract: DataFrame, out_root: str, years=STUDY_YEARS, drop_negative: bool = False) -> DataFrame:
    """Clean the extract and publish it as a new snapshot of the cleaned table, partitioned by fiscal
    year; returns the run report (dedup counts, rows per year, missing start dates, negatives).

    The rows are cleaned once and grouped into distinct rows with their repeat counts (partial
    aggregation on the map side collapses a heavily repeated row before the shuffle). That grouped
    table is written once as a work table in the shared folder: the published snapshot and every
    report line are computed from it, so they all describe the same rows. A stopped run leaves no
    committed snapshot, and a rerun publishes a complete new one."""
    extract = with_extract_names(extract)
    counted = materialize(
        clean_rows(extract, years, drop_negative).groupBy(*CLEANED_COLUMNS).agg(F.count("*").alias("_repeats")),
        "clean-work")
    path = write_snapshot(counted.select(*CLEANED_COLUMNS), out_root, partition_by=["fiscal_year"])
    repeats = F.col("_repeats")
    totals = counted.agg(
        F.sum(repeats).cast("bigint").alias("rows_before"), F.count("*").cast("bigint").alias("rows_after"),
        F.count_if(F.col("agency_start_date").isNull()).cast("bigint").alias("missing_start_date"),
        *[F.sum(F.when(F.col(c) < 0, repeats).otherwise(0)).cast("bigint").alias(c)
          for c in PROFILE_NUMERIC_COLUMNS]).first()
    report = [("rows_before", None, totals["rows_before"]), ("rows_after", None, totals["rows_after"]),
              ("rows_removed", None, totals["rows_before"] - totals["rows_after"])]
    report += [("rows_in_year", str(r["fiscal_year"]), int(r["row_count"])) for r in year_counts(counted).collect()]
    report += [("missing_start_date", None, totals["missing_start_date"])]
    report += [("negative_values", c, totals[c]) for c in PROFILE_NUMERIC_COLUMNS]
    spark = extract.sparkSession
    stored = report_path(path)
    spark.createDataFrame(report, "measure string, detail string, value bigint").withColumn(
        "snapshot", F.lit(path)).coalesce(1).write.mode("errorifexists").parquet(stored)
    return spark.read.parquet(stored)


def report_path(snapshot: str) -> str:
    """Where the report of the cleaning run that wrote ``snapshot`` is stored, beside it."""
    root, _, name = snapshot.rpartition("/")
    return f"{root}/report-{name}"


def run_report(report: DataFrame) -> DataFrame:
    """A stored run report as (measure, item, value); item is '' where a measure has one value."""
    measure = F.when(F.col("measure") == "rows_in_year", "year_rows").otherwise(F.col("measure"))
    return report.select(measure.alias("measure"), F.coalesce("detail", F.lit("")).alias("item"), "value")
