"""Column layouts and fixed vocabularies of the payroll data."""

from __future__ import annotations

# Raw extract data columns, as delivered (all text); extract_batch and loaded_at describe the landing.
RAW_DATA_COLUMNS = [
    "fiscal_year", "payroll_number", "agency_name", "last_name", "first_name", "mid_init",
    "agency_start_date", "work_location_borough", "title_description", "leave_status_as_of_june_30",
    "base_salary", "pay_basis", "regular_hours", "regular_gross_paid", "ot_hours", "total_ot_paid",
    "total_other_pay",
]
RAW_LANDING_COLUMNS = ["extract_batch", "loaded_at"]

# Values a CSV reader treats as missing by default (the pandas default NA list), exactly as spelled.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
]

# Words that mean "missing" after text is trimmed and upper-cased.
TEXT_NULL_WORDS = ["", "NAN", "NONE", "NULL"]

# Words that mean "missing" in a money field after '$' and ',' are removed and the text is trimmed.
MONEY_NULL_WORDS = ["", "nan", "NaN", "None", "NONE"]

# Header renames applied after trimming, lower-casing and replacing spaces and '/' by '_'.
HEADER_RENAMES = {
    "mid_init": "middle_initial",
    "leave_status_as_of_june_30": "leave_status",
    "ot_hours": "overtime_hours",
    "total_ot_paid": "total_overtime_paid",
}

TEXT_COLUMNS = [
    "agency_name", "last_name", "first_name", "work_location_borough", "title_description",
    "leave_status", "pay_basis",
]
MONEY_COLUMNS = ["base_salary", "regular_gross_paid", "total_overtime_paid", "total_other_pay"]
HOURS_COLUMNS = ["regular_hours", "overtime_hours"]

MONEY_TYPE = "decimal(14,2)"
HOURS_TYPE = "decimal(10,2)"

# The cleaned payroll record, in order.
CLEANED_COLUMNS = [
    "fiscal_year", "agency_name", "last_name", "first_name", "middle_initial", "agency_start_date",
    "work_location_borough", "title_description", "leave_status", "base_salary", "pay_basis",
    "regular_hours", "regular_gross_paid", "overtime_hours", "total_overtime_paid", "total_other_pay",
    "total_compensation", "overtime_pay_share", "total_hours", "overtime_hours_share",
]

# Text columns normalized by the second pass before modelling (middle initial blank when missing).
SECOND_PASS_COLUMNS = [
    "agency_name", "title_description", "work_location_borough", "first_name", "last_name",
    "middle_initial", "leave_status", "pay_basis",
]

# Estimated employee identity; a missing start date is a valid part of it.
IDENTITY_COLUMNS = ["first_name", "last_name", "middle_initial", "agency_start_date"]

# Numeric columns that may carry negative corrections.
NEGATIVE_CHECK_COLUMNS = [
    "base_salary", "regular_hours", "regular_gross_paid", "overtime_hours",
    "total_overtime_paid", "total_other_pay",
]
PROFILE_NUMERIC_COLUMNS = NEGATIVE_CHECK_COLUMNS + ["total_compensation"]

# Measures carried by the fact table and the nested compensation record.
MEASURE_COLUMNS = [
    "base_salary", "pay_basis", "regular_hours", "regular_gross_paid", "overtime_hours",
    "total_overtime_paid", "total_other_pay", "total_compensation", "overtime_pay_share",
    "total_hours", "overtime_hours_share",
]

# The star: dimension tables with (surrogate key, natural key), in load order, then the fact.
DIMENSIONS = [
    ("agencies", "agency_id", "agency_name"),
    ("job_titles", "title_id", "title_description"),
    ("work_locations", "location_id", "work_location_borough"),
    ("fiscal_years", "fiscal_year_id", "fiscal_year"),
]
FACT_TABLE = "payroll_records"
FACT_COLUMNS = [
    "payroll_record_id", "employee_id", "agency_id", "title_id", "location_id", "fiscal_year_id",
    "leave_status", "base_salary", "pay_basis", "regular_hours", "regular_gross_paid", "overtime_hours",
    "total_overtime_paid", "total_other_pay", "total_compensation", "overtime_pay_share", "total_hours",
    "overtime_hours_share",
]
EMPLOYEE_COLUMNS = ["employee_id"] + IDENTITY_COLUMNS
LOAD_ORDER = ["agencies", "job_titles", "work_locations", "fiscal_years", "employees", FACT_TABLE]
STAR_COLUMN_COUNTS = {"agencies": 2, "job_titles": 2, "work_locations": 2, "fiscal_years": 2,
                      "employees": len(EMPLOYEE_COLUMNS), FACT_TABLE: len(FACT_COLUMNS)}

# Fact foreign keys and the dimension each resolves in.
FOREIGN_KEYS = [
    ("employee_id", "employees"),
    ("agency_id", "agencies"),
    ("title_id", "job_titles"),
    ("location_id", "work_locations"),
    ("fiscal_year_id", "fiscal_years"),
]

# Fiscal years under study by default.
STUDY_YEARS = (2024, 2025)
FISCAL_YEAR_RANGE = (2000, 2100)

# The five boroughs the dashboard shows.
DASHBOARD_BOROUGHS = ["MANHATTAN", "BROOKLYN", "QUEENS", "BRONX", "RICHMOND"]
DASHBOARD_NUMERIC_COLUMNS = [
    "base_salary", "regular_hours", "regular_gross_paid", "overtime_hours", "total_overtime_paid",
    "total_other_pay", "total_compensation", "overtime_pay_share", "total_hours", "overtime_hours_share",
]
