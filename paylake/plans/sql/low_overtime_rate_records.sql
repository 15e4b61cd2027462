-- low_overtime_rate_records: DuckDB statement of the answer, over views named after the tables.
WITH records AS (
    SELECT fiscal_year,
           coalesce(upper(regexp_replace(agency_name, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), 'UNKNOWN') AS agency_name,
           coalesce(upper(regexp_replace(last_name, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), 'UNKNOWN') AS last_name,
           coalesce(upper(regexp_replace(first_name, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), 'UNKNOWN') AS first_name,
           CASE WHEN coalesce(upper(regexp_replace(middle_initial, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), 'UNKNOWN') = 'UNKNOWN' THEN '' ELSE coalesce(upper(regexp_replace(middle_initial, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), 'UNKNOWN') END AS middle_initial,
           agency_start_date,
           coalesce(upper(regexp_replace(work_location_borough, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), 'UNKNOWN') AS work_location_borough,
           coalesce(upper(regexp_replace(title_description, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), 'UNKNOWN') AS title_description,
           coalesce(upper(regexp_replace(leave_status, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), 'UNKNOWN') AS leave_status,
           base_salary, coalesce(upper(regexp_replace(pay_basis, '^[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), 'UNKNOWN') AS pay_basis, regular_hours, regular_gross_paid, overtime_hours,
           total_overtime_paid, total_other_pay, total_compensation, overtime_pay_share, total_hours,
           overtime_hours_share
    FROM payroll_cleaned
)
SELECT first_name, last_name, agency_name, title_description, pay_basis, regular_hours, overtime_hours,
       regular_gross_paid, total_overtime_paid,
       CAST(CAST(sign(CAST((regular_gross_paid) * 100 AS HUGEINT)) * ((2 * abs(CAST((regular_gross_paid) * 100 AS HUGEINT)) * 100 + CAST((regular_hours) * 100 AS HUGEINT)) // (2 * CAST((regular_hours) * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 100::DECIMAL(38,2) AS DECIMAL(18,2)) AS estimated_regular_hourly_rate,
       CAST(CAST(sign(CAST((total_overtime_paid) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_overtime_paid) * 100 AS HUGEINT)) * 100 + CAST((overtime_hours) * 100 AS HUGEINT)) // (2 * CAST((overtime_hours) * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 100::DECIMAL(38,2) AS DECIMAL(18,2)) AS actual_overtime_hourly_rate,
       CAST(CAST(sign(CAST((regular_gross_paid * 1.5) * 100 AS HUGEINT)) * ((2 * abs(CAST((regular_gross_paid * 1.5) * 100 AS HUGEINT)) * 100 + CAST((regular_hours) * 100 AS HUGEINT)) // (2 * CAST((regular_hours) * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 100::DECIMAL(38,2) AS DECIMAL(18,2)) AS estimated_expected_overtime_rate,
       CAST(CAST(sign(CAST((total_overtime_paid * regular_hours) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_overtime_paid * regular_hours) * 100 AS HUGEINT)) * 10000 + CAST((overtime_hours * regular_gross_paid * 1.5) * 100 AS HUGEINT)) // (2 * CAST((overtime_hours * regular_gross_paid * 1.5) * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 10000::DECIMAL(38,4) AS DECIMAL(18,4)) AS actual_to_expected_overtime_ratio
FROM records
WHERE regular_hours >= 100 AND overtime_hours >= 10 AND regular_gross_paid > 0 AND total_overtime_paid > 0
  AND pay_basis = 'PER ANNUM' AND total_overtime_paid * regular_hours < 1.5 * regular_gross_paid * overtime_hours
ORDER BY actual_to_expected_overtime_ratio LIMIT 25
