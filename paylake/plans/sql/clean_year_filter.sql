-- clean_year_filter: DuckDB statement of the answer, over views named after the tables.
SELECT * FROM payroll_extract
WHERE TRY_CAST(regexp_replace(fiscal_year, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS INTEGER) IN (2024, 2025)
