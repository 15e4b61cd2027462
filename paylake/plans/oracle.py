"""DuckDB statements of query answers, kept as ``sql/<query>.sql`` beside the plans.

They are tests of the Spark jobs: each states, in plain SQL over views named after the tables, what
the query of the same name returns (surrogate ids with an open assignment are left out)."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Answers that carry surrogate ids whose values are open; their statements leave the ids out.
OPEN_ID_QUERIES = {"high_overtime_records", "employee_overtime_rank", "low_overtime_rate_records",
                   "underpaid_overtime_records", "top_overtime_records"}


def oracle_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
