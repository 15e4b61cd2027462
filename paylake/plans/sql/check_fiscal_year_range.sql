-- check_fiscal_year_range: DuckDB statement of the answer, over views named after the tables.
SELECT fiscal_year, count(*) AS record_count FROM payroll_cleaned
WHERE fiscal_year NOT BETWEEN 2000 AND 2100 GROUP BY fiscal_year ORDER BY fiscal_year
