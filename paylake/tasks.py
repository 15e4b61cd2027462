"""Published queries: one function per query, each taking (spark, base_dir).

``base_dir`` is a folder of Parquet tables named ``<table>.parquet`` (payroll_extract, payroll_cleaned,
known_agencies, known_titles, known_employees). Each function reads the tables it needs and returns a
DataFrame; nothing is collected here except small metadata. The cleaned table, the star, the nested records and the merged
dimensions have one place each per data folder below the shared ``spark.checkpoint.dir``, and a new run replaces what
readers see there; other jobs write to a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.plans import analytics, charts, checks, cleaning, dashboard, deliveries, headcounts, identities, nested_questions as nq
from paylake.plans import paired, profile, publish, star_questions as sq, upserts
from paylake.plans.export import export_question_results as _export
from paylake.plans.nested import build_nested, nested_for_counts as _nested_for_counts
from paylake.plans.nested import nested_load_check as _nested_load_check, write_nested
from paylake.plans.publish import write_star
from paylake.plans.records import clean_text_second_pass as _second_pass
from paylake.plans.release import publish_payroll_release as _publish_release
from paylake.plans.star import Star, table_row_counts as _table_row_counts
from paylake.schemas import FACT_TABLE
from paylake.session import new_run_folder, published_root
from paylake.sources.raw import header_mapping, read_na_tokens as _read_na_tokens
from paylake.sources.sinks import read_snapshot, write_snapshot
from paylake.sources.tables import (
    numbered_rows, read_cleaned, read_extract, read_known_agencies, read_known_employees, read_known_titles,
)


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned payroll records after the second text pass (every row, repeats too)."""
    return _second_pass(read_cleaned(spark, base_dir))


def star(spark: SparkSession, base_dir: str) -> Star:
    numbered = numbered_rows(spark, base_dir, "payroll_cleaned", "payroll_record_id")
    return Star(records(spark, base_dir), numbered=_second_pass(numbered, "payroll_record_id"))


def nested(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_nested(star(spark, base_dir))


def nested_for_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _nested_for_counts(records(spark, base_dir))


def both_layouts(spark: SparkSession, base_dir: str) -> tuple[Star, DataFrame]:
    """The star and the nested records of a data folder, each written once for many questions."""
    folder = new_run_folder(spark, "layouts")
    built = star(spark, base_dir)
    stored = write_star(built, f"{folder}/star")
    dimensions = {name: table for name, table in stored.tables().items() if name != FACT_TABLE}
    return stored, spark.read.parquet(write_nested(build_nested(Star(built.records, dimensions)), f"{folder}/nested"))


# ---- star-layout questions ------------------------------------------------------------------------
def agency_overtime_spend(spark, base_dir):
    return sq.agency_overtime_spend(star(spark, base_dir))


def agency_overtime_reliance(spark, base_dir):
    return sq.agency_overtime_reliance(star(spark, base_dir))


def agency_total_compensation(spark, base_dir):
    return sq.agency_total_compensation(star(spark, base_dir))


def fiscal_year_spend(spark, base_dir):
    return sq.fiscal_year_spend(star(spark, base_dir))


def title_avg_overtime(spark, base_dir):
    return sq.title_avg_overtime(star(spark, base_dir))


def title_avg_compensation_annual(spark, base_dir):
    return sq.title_avg_compensation_annual(star(spark, base_dir))


def high_overtime_records(spark, base_dir):
    return sq.high_overtime_records(star(spark, base_dir))


def employee_overtime_rank(spark, base_dir):
    return sq.employee_overtime_rank(star(spark, base_dir))


def agency_overtime_per_employee(spark, base_dir):
    return sq.agency_overtime_per_employee(star(spark, base_dir))


def low_overtime_rate_records(spark, base_dir):
    return sq.low_overtime_rate_records(star(spark, base_dir))


# ---- nested-layout questions ----------------------------------------------------------------------
def underpaid_overtime_records(spark, base_dir):
    return nq.underpaid_overtime_records(nested(spark, base_dir))


def title_avg_overtime_top10(spark, base_dir):
    return nq.title_avg_overtime_top10(nested_for_counts(spark, base_dir))


def agency_overtime_hours_per_head(spark, base_dir):
    return nq.agency_overtime_hours_per_head(nested_for_counts(spark, base_dir))


def title_avg_overtime_paid(spark, base_dir):
    return nq.title_avg_overtime_paid(nested_for_counts(spark, base_dir))


def agency_overtime_headcount(spark, base_dir):
    return nq.agency_overtime_headcount(nested_for_counts(spark, base_dir))


def agency_overtime_ratio(spark, base_dir):
    return nq.agency_overtime_ratio(nested_for_counts(spark, base_dir))


def fiscal_year_spend_headcount(spark, base_dir):
    return nq.fiscal_year_spend_headcount(nested_for_counts(spark, base_dir))


def title_avg_compensation_positive(spark, base_dir):
    return nq.title_avg_compensation_positive(nested_for_counts(spark, base_dir))


def agency_compensation_per_head(spark, base_dir):
    return nq.agency_compensation_per_head(nested_for_counts(spark, base_dir))


# ---- questions asked of both layouts (answered here on the star) -----------------------------------
def underpaid_count(spark, base_dir):
    return paired.underpaid_count(star(spark, base_dir))


def top_overtime_records(spark, base_dir):
    return paired.top_overtime_records(star(spark, base_dir))


def agency_hours_per_head(spark, base_dir):
    return paired.agency_hours_per_head(star(spark, base_dir))


def title_avg_overtime_no_floor(spark, base_dir):
    return paired.title_avg_overtime_no_floor(star(spark, base_dir))


def agency_ot_spend(spark, base_dir):
    return paired.agency_ot_spend(star(spark, base_dir))


def agency_ot_ratio(spark, base_dir):
    return paired.agency_ot_ratio(star(spark, base_dir))


def year_spend(spark, base_dir):
    return paired.year_spend(star(spark, base_dir))


def title_avg_compensation_floor10(spark, base_dir):
    return paired.title_avg_compensation_floor10(star(spark, base_dir))


def agency_comp_per_head(spark, base_dir):
    return paired.agency_comp_per_head(star(spark, base_dir))


def agency_ot_total(spark, base_dir):
    return paired.agency_ot_total(star(spark, base_dir))


def agency_ot_reliance(spark, base_dir):
    return paired.agency_ot_reliance(star(spark, base_dir))


def year_comp_ot(spark, base_dir):
    return paired.year_comp_ot(star(spark, base_dir))


def high_compensation_summary(spark, base_dir):
    return paired.high_compensation_summary(star(spark, base_dir))


def layout_parity(spark, base_dir):
    return paired.layout_parity(*both_layouts(spark, base_dir))


# ---- chart data -----------------------------------------------------------------------------------
def display_label(spark, base_dir):
    return charts.display_labels(records(spark, base_dir))


def chart_top_agencies_overtime(spark, base_dir):
    return charts.chart_top_agencies_overtime(records(spark, base_dir))


def chart_reliance_percent(spark, base_dir):
    return charts.chart_reliance_percent(records(spark, base_dir))


def chart_top_agencies_compensation(spark, base_dir):
    return charts.chart_top_agencies_compensation(records(spark, base_dir))


def chart_year_trend_billions(spark, base_dir):
    return charts.chart_year_trend_billions(records(spark, base_dir))


def chart_title_avg_overtime(spark, base_dir):
    return charts.chart_title_avg_overtime(records(spark, base_dir))


def publish_chart_data(spark, base_dir):
    return charts.publish_chart_data(records(spark, base_dir), new_run_folder(spark, "charts"))


# ---- star modelling and checks --------------------------------------------------------------------
def clean_text_second_pass(spark, base_dir):
    return records(spark, base_dir)


def dim_agencies(spark, base_dir):
    return star(spark, base_dir).agencies


def dim_job_titles(spark, base_dir):
    return star(spark, base_dir).job_titles


def dim_work_locations(spark, base_dir):
    return star(spark, base_dir).work_locations


def dim_fiscal_years(spark, base_dir):
    return star(spark, base_dir).fiscal_years


def dim_employees(spark, base_dir):
    return star(spark, base_dir).employees


def fact_payroll(spark, base_dir):
    return star(spark, base_dir).payroll_records


def table_row_counts(spark, base_dir):
    return _table_row_counts(star(spark, base_dir))


def build_star_schema(spark, base_dir):
    return publish.build_star_schema(star(spark, base_dir), published_root(spark, base_dir, "star"))


def load_star_tables(spark, base_dir):
    """Each run appends the folder's records as one further load to those published before."""
    return publish.append_records(records(spark, base_dir), published_root(spark, base_dir, "star-loads"))


def load_star_by_year(spark, base_dir):
    """Starts from an empty star, so the report covers every year of the folder."""
    return publish.load_star_by_year(records(spark, base_dir), new_run_folder(spark, "star-by-year"))


def repair_star_names(spark, base_dir):
    root = new_run_folder(spark, "star-repair")
    publish.build_star_schema(star(spark, base_dir), root)
    return publish.repair_star_names(publish.read_star(spark, root), root)


def headcount_totals(spark, base_dir):
    """The latest fiscal year arrives as a delivery of its own, after the others."""
    root, every = new_run_folder(spark, "headcounts"), records(spark, base_dir)
    latest = every.agg(F.max("fiscal_year")).first()[0]
    headcounts.add_headcounts(every.where(F.col("fiscal_year") != F.lit(latest)), root)
    headcounts.add_headcounts(every.where(F.col("fiscal_year") == F.lit(latest)), root)
    return headcounts.headcount_totals(headcounts.read_headcounts(spark, root))


def agency_staff_turnover(spark, base_dir):
    return deliveries.agency_staff_turnover(read_extract(spark, base_dir))


def continue_star_load(spark, base_dir):
    return publish.continue_star_load(
        star(spark, base_dir), read_known_agencies(spark, base_dir), read_known_titles(spark, base_dir),
        read_known_employees(spark, base_dir), published_root(spark, base_dir, "continued-star"))


def check_primary_keys(spark, base_dir):
    return checks.check_primary_keys(star(spark, base_dir))


def check_natural_keys(spark, base_dir):
    return checks.check_natural_keys(star(spark, base_dir))


def check_not_null(spark, base_dir):
    return checks.check_not_null(star(spark, base_dir))


def check_foreign_keys(spark, base_dir):
    return checks.check_foreign_keys(star(spark, base_dir))


def check_fiscal_year_range(spark, base_dir):
    return checks.check_fiscal_year_range(read_cleaned(spark, base_dir))


def derived_columns_validation(spark, base_dir):
    report = checks.derived_columns_validation(read_cleaned(spark, base_dir))
    checks.assert_no_violations(report, "violations", "derived columns")
    return report


# ---- nested modelling -----------------------------------------------------------------------------
def build_nested_records(spark, base_dir):
    path = write_nested(nested(spark, base_dir), published_root(spark, base_dir, "nested"))
    return _nested_load_check(spark.read.parquet(path))


def agency_ot_total_nested(spark, base_dir):
    path = write_nested(nested(spark, base_dir), published_root(spark, base_dir, "nested"))
    totals = paired.agency_ot_total(spark.read.parquet(path))
    return totals.select("agency_name", totals["total_ot_paid"].cast("decimal(24,2)").alias("total_overtime_spending"))


def nested_load_check(spark, base_dir):
    return _nested_load_check(nested(spark, base_dir))


# ---- cleaning the raw extract ---------------------------------------------------------------------
def read_na_tokens(spark, base_dir):
    return _read_na_tokens(read_extract(spark, base_dir))


def standardize_headers(spark, base_dir):
    return header_mapping(spark, read_extract(spark, base_dir).columns)


def clean_year_filter(spark, base_dir):
    return cleaning.clean_year_filter(read_extract(spark, base_dir))


def clean_text(spark, base_dir):
    return cleaning.text_columns(read_extract(spark, base_dir))


def clean_middle_initial(spark, base_dir):
    return cleaning.middle_initial_column(read_extract(spark, base_dir))


def clean_money(spark, base_dir):
    return cleaning.money_columns(read_extract(spark, base_dir))


def clean_hours(spark, base_dir):
    return cleaning.hours_columns(read_extract(spark, base_dir))


def clean_date(spark, base_dir):
    return cleaning.date_column(read_extract(spark, base_dir))


def derive_totals(spark, base_dir):
    return cleaning.derive_totals(read_extract(spark, base_dir))


def derive_shares(spark, base_dir):
    return cleaning.derive_shares(read_extract(spark, base_dir))


def drop_negative_rows(spark, base_dir):
    return cleaning.drop_negative_rows(read_cleaned(spark, base_dir))


def dedup_exact(spark, base_dir):
    return cleaning.dedup_exact(read_cleaned(spark, base_dir))


def dedup_report(spark, base_dir):
    return cleaning.dedup_report(read_cleaned(spark, base_dir))


def clean_payroll_extract(spark, base_dir):
    report = cleaning.run_clean_job(read_extract(spark, base_dir), published_root(spark, base_dir, "cleaned"))
    path = report.select("snapshot").first()["snapshot"]
    return spark.read.parquet(path).select(*cleaning.CLEANED_COLUMNS)


def cleaning_run_report(spark, base_dir):
    report = cleaning.run_clean_job(read_extract(spark, base_dir), published_root(spark, base_dir, "cleaned"))
    return cleaning.run_report(report)


def backfill_fiscal_years(spark, base_dir):
    return deliveries.backfill_fiscal_years(read_extract(spark, base_dir), published_root(spark, base_dir, "cleaned"))


def publish_payroll_release(spark, base_dir):
    return _publish_release(read_extract(spark, base_dir), published_root(spark, base_dir, "release"))


def reconcile_landing_batches(spark, base_dir):
    return deliveries.reconcile_landing_batches(read_extract(spark, base_dir))


def unparseable_value_report(spark, base_dir):
    extract = read_extract(spark, base_dir)
    profile.quarantine_rows(extract).write.mode("errorifexists").parquet(new_run_folder(spark, "quarantine"))
    return profile.unparseable_value_report(extract)


# ---- profiles -------------------------------------------------------------------------------------
def profile_shape(spark, base_dir):
    return profile.profile_shape(read_extract(spark, base_dir))


def profile_nulls(spark, base_dir):
    return profile.profile_nulls(read_extract(spark, base_dir))


def profile_negatives(spark, base_dir):
    return cleaning.negative_counts(cleaning.clean_rows(read_extract(spark, base_dir)))


def profile_year_counts(spark, base_dir):
    return cleaning.year_counts(cleaning.clean_payroll_extract(read_extract(spark, base_dir)))


def profile_missing_start_date(spark, base_dir):
    return cleaning.missing_start_dates(cleaning.clean_payroll_extract(read_extract(spark, base_dir)))


def profile_zero_hour_overtime(spark, base_dir):
    return profile.profile_zero_hour_overtime(read_cleaned(spark, base_dir))


# ---- dashboard ------------------------------------------------------------------------------------
def dash_base(spark, base_dir):
    return dashboard.dash_base(read_cleaned(spark, base_dir))


def dash_options(spark, base_dir):
    return dashboard.dash_options(dash_base(spark, base_dir))


def dash_metrics(spark, base_dir):
    return dashboard.dash_metrics(dash_base(spark, base_dir))


def dash_top_agencies(spark, base_dir):
    return dashboard.dash_top_agencies(dash_base(spark, base_dir))


def dash_overtime_histogram(spark, base_dir):
    return dashboard.dash_overtime_histogram(dash_base(spark, base_dir))


def dash_top_titles(spark, base_dir):
    return dashboard.dash_top_titles(dash_base(spark, base_dir))


def dash_hours_vs_pay(spark, base_dir):
    return dashboard.dash_hours_vs_pay(dash_base(spark, base_dir))


def dash_hours_pay_bins(spark, base_dir):
    return dashboard.dash_hours_pay_bins(dash_base(spark, base_dir))


def refresh_dashboard_data(spark, base_dir):
    return dashboard.refresh_dashboard_data(read_cleaned(spark, base_dir), new_run_folder(spark, "dashboard"))


# ---- further analyses -----------------------------------------------------------------------------
def approx_agency_headcount(spark, base_dir):
    return analytics.approx_agency_headcount(records(spark, base_dir))


def title_compensation_quantiles(spark, base_dir):
    return analytics.title_compensation_quantiles(records(spark, base_dir))


def employee_year_over_year(spark, base_dir):
    return analytics.employee_year_over_year(records(spark, base_dir))


def overtime_concentration(spark, base_dir):
    return analytics.overtime_concentration(records(spark, base_dir))


def employee_identity_collisions(spark, base_dir):
    return identities.identity_collisions(read_extract(spark, base_dir))


def match_agency_employees(spark, base_dir):
    return identities.match_agency_employees(records(spark, base_dir))


def title_pay_clusters(spark, base_dir):
    return analytics.title_pay_clusters(records(spark, base_dir))


def overtime_anomaly_model(spark, base_dir):
    return analytics.overtime_anomaly_scores(records(spark, base_dir))


def upsert_known_employees(spark, base_dir):
    merged = upserts.upsert_known_employees(records(spark, base_dir), read_known_employees(spark, base_dir))
    path = write_snapshot(merged, published_root(spark, base_dir, "employees"))
    return spark.read.parquet(path)


def upsert_star_dimensions(spark, base_dir):
    merged = upserts.upsert_star_dimensions(records(spark, base_dir), read_known_agencies(spark, base_dir),
                                            read_known_titles(spark, base_dir))
    path = write_snapshot(merged, published_root(spark, base_dir, "dimensions"), partition_by=["dimension"])
    return spark.read.parquet(path).select("dimension", "id", "name", "is_new")


def export_question_results(spark, base_dir):
    return _export(*both_layouts(spark, base_dir), new_run_folder(spark, "exports"))


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed snapshot of a table this library published."""
    return read_snapshot(spark, root)

