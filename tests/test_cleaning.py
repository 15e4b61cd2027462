"""Cleaning the raw extract: laws of the cleaned table and the run report."""

from pyspark.sql import functions as F

from paylake.plans import cleaning, profile
from paylake.schemas import CLEANED_COLUMNS
from paylake.sources.tables import read_extract

# Made-up raw rows for the test: padding, case, missing words, junk amounts and a re-sent copy.
RAW = [
    ("2024", "1", " dept  of ed ", "smith", "ann", None, "01/02/2010", " queens", "clerk", "ACTIVE", "$1,000.00",
     "per annum", "100", "2,000.00", "10", "$500.00", "-5", "FY2024-R01"),
    ("2024", "1", "DEPT OF ED", "SMITH", "ANN", "", "01/02/2010", "QUEENS", "CLERK", "ACTIVE", "1000", "PER ANNUM",
     "100.00", "2000", "10.00", "500", "-5.00", "FY2024-R01-RESEND"),
    ("2025", "2", "nan", " na ", "None", " b ", "12/31/9999", None, "clerk", None, "abc", None, "x", "(100.00)", "",
     "1e3", None, "FY2025-R01"),
    ("2019", "3", "OLD", "X", "Y", "", "2019-01-01", "BRONX", "T", "A", "1", "P", "1", "1", "1", "1", "1", "FY2019-R01"),
    (" 2025 ", "4", "ZERO", "Z", "Z", "", "2020-02-30", "BRONX", "T", "A", "0", "P", "0", "0", "0", "0", "0", "FY2025-R02"),
]
COLS = ("fiscal_year payroll_number agency_name last_name first_name mid_init agency_start_date work_location_borough "
        "title_description leave_status_as_of_june_30 base_salary pay_basis regular_hours regular_gross_paid ot_hours "
        "total_ot_paid total_other_pay extract_batch").split()


def raw_frame(spark):
    return spark.createDataFrame(RAW, ", ".join(f"{c} string" for c in COLS)).withColumn(
        "loaded_at", F.current_timestamp())


def test_clean_payroll_extract_small(spark):
    out = cleaning.clean_payroll_extract(raw_frame(spark)).orderBy("agency_name").collect()
    assert [r["agency_name"] for r in out] == ["DEPT OF ED", "UNKNOWN", "ZERO"]
    ed, unknown, zero = out
    assert ed["total_compensation"] == 2495 and ed["overtime_pay_share"] == 500 / 2495
    assert ed["middle_initial"] is None and ed["work_location_borough"] == "QUEENS"
    assert unknown["last_name"] is None  # ' na ' cleans to 'NA', which a reader takes as missing
    assert unknown["first_name"] == "UNKNOWN"
    assert unknown["base_salary"] == 0 and unknown["total_overtime_paid"] == 1000 and unknown["regular_hours"] == 0
    assert unknown["agency_start_date"] is None and unknown["middle_initial"] == "B"
    assert zero["overtime_pay_share"] == 0.0 and zero["agency_start_date"] is None


def test_cleaned_table_laws(spark, sf001):
    cleaned = cleaning.clean_payroll_extract(read_extract(spark, sf001))
    assert cleaned.columns == CLEANED_COLUMNS
    assert cleaned.count() == cleaned.distinct().count()
    assert cleaned.where(~F.col("fiscal_year").isin(2024, 2025)).count() == 0
    text = ["agency_name", "title_description", "pay_basis"]
    assert cleaned.where(" OR ".join(f"{c} RLIKE '(^\\\\s|\\\\s$|  |[a-z])'" for c in text)).count() == 0


def test_run_report(spark, tmp_path):
    report = {(r["measure"], r["detail"]): r["value"]
              for r in cleaning.run_clean_job(raw_frame(spark), str(tmp_path / "cleaned")).collect()}
    assert report[("rows_before", None)] == 4 and report[("rows_after", None)] == 3
    assert report[("rows_removed", None)] == 1 and report[("negative_values", "total_other_pay")] == 2


def test_unparseable_report(spark):
    rep = {r["column_name"]: (r["present"], r["unreadable"])
           for r in profile.unparseable_value_report(raw_frame(spark)).collect()}
    assert rep["base_salary"] == (4, 1) and rep["regular_gross_paid"] == (4, 1)
    assert rep["regular_hours"] == (4, 1) and rep["agency_start_date"] == (4, 1)
    bad = profile.quarantine_rows(raw_frame(spark)).collect()
    assert sorted(tuple(sorted(r["failed_columns"])) for r in bad) == [
        ("agency_start_date",), ("base_salary", "regular_gross_paid", "regular_hours")]
