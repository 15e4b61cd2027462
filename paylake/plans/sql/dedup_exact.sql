-- dedup_exact: DuckDB statement of the answer, over views named after the tables.
SELECT DISTINCT * FROM payroll_cleaned
