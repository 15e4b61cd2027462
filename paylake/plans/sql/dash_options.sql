-- dash_options: DuckDB statement of the answer, over views named after the tables.
WITH base AS (
    SELECT fiscal_year,
           coalesce(upper(regexp_replace(work_location_borough, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), 'NAN') AS borough
    FROM payroll_cleaned
    WHERE overtime_hours >= 0 AND total_overtime_paid >= 0
),
shown AS (
    SELECT * FROM base WHERE borough IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'RICHMOND')
),
years AS (SELECT DISTINCT fiscal_year FROM shown WHERE fiscal_year IS NOT NULL),
boroughs AS (SELECT DISTINCT borough FROM shown)
SELECT 'year' AS kind, CAST(fiscal_year AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY fiscal_year) AS INTEGER) AS position
FROM years
UNION ALL
SELECT 'borough' AS kind, borough AS value, CAST(row_number() OVER (ORDER BY borough) AS INTEGER) AS position
FROM boroughs
