-- agency_compensation_per_head: DuckDB statement of the answer, over views named after the tables.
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
SELECT agency_name AS agency, CAST(sum(total_compensation) AS DECIMAL(24,2)) AS total_compensation,
       CAST(sum(regular_gross_paid) AS DECIMAL(24,2)) AS total_regular_gross,
       CAST(sum(total_overtime_paid) AS DECIMAL(24,2)) AS total_ot_paid,
       CAST(sum(total_other_pay) AS DECIMAL(24,2)) AS total_other_pay,
       count(DISTINCT (first_name, last_name, middle_initial, coalesce(CAST(agency_start_date AS VARCHAR), '<null>'))) AS headcount,
       CAST(sum(total_compensation) AS DOUBLE) / count(DISTINCT (first_name, last_name, middle_initial, coalesce(CAST(agency_start_date AS VARCHAR), '<null>'))) AS avg_compensation_per_employee
FROM records GROUP BY agency_name ORDER BY total_compensation DESC, agency
