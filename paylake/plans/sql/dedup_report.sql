-- dedup_report: DuckDB statement of the answer, over views named after the tables.
SELECT (SELECT count(*) FROM payroll_cleaned) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payroll_cleaned)) AS rows_after,
       (SELECT count(*) FROM payroll_cleaned) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payroll_cleaned)) AS rows_removed
