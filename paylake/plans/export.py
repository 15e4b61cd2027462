"""Exporting every business question's answer as a headered CSV folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paylake.plans import nested_questions as nq
from paylake.plans import star_questions as sq
from paylake.plans.star import Star
from paylake.sources.sinks import write_csv_folder

STAR_QUESTIONS = {
    "agency_overtime_spend": sq.agency_overtime_spend,
    "agency_overtime_reliance": sq.agency_overtime_reliance,
    "agency_total_compensation": sq.agency_total_compensation,
    "fiscal_year_spend": sq.fiscal_year_spend,
    "title_avg_overtime": sq.title_avg_overtime,
    "title_avg_compensation_annual": sq.title_avg_compensation_annual,
    "high_overtime_records": sq.high_overtime_records,
    "employee_overtime_rank": sq.employee_overtime_rank,
    "agency_overtime_per_employee": sq.agency_overtime_per_employee,
    "low_overtime_rate_records": sq.low_overtime_rate_records,
}
NESTED_QUESTIONS = {
    "underpaid_overtime_records": nq.underpaid_overtime_records,
    "title_avg_overtime_top10": nq.title_avg_overtime_top10,
    "agency_overtime_hours_per_head": nq.agency_overtime_hours_per_head,
    "title_avg_overtime_paid": nq.title_avg_overtime_paid,
    "agency_overtime_headcount": nq.agency_overtime_headcount,
    "agency_overtime_ratio": nq.agency_overtime_ratio,
    "fiscal_year_spend_headcount": nq.fiscal_year_spend_headcount,
    "title_avg_compensation_positive": nq.title_avg_compensation_positive,
    "agency_compensation_per_head": nq.agency_compensation_per_head,
}


def export_question_results(star: Star, nested: DataFrame, out_dir: str) -> DataFrame:
    """Write each question's answer to ``<out_dir>/<question>``; returns (question, row_count, path).

    Top-k answers are a handful of rows and written as one file; whole-table answers keep their
    partitioning so no single task writes a large result."""
    spark = nested.sparkSession
    rows = []
    answers = [(n, q(star)) for n, q in STAR_QUESTIONS.items()] + [(n, q(nested)) for n, q in NESTED_QUESTIONS.items()]
    for name, answer in answers:
        path = f"{out_dir.rstrip('/')}/{name}"
        rows.append((name, write_csv_folder(answer, path), path))
    return spark.createDataFrame(rows, "question string, row_count bigint, path string")
