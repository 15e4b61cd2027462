-- agency_overtime_per_employee: DuckDB statement of the answer, over views named after the tables.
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
), per_agency AS (
    SELECT agency_name, count(DISTINCT (first_name, last_name, middle_initial, coalesce(CAST(agency_start_date AS VARCHAR), '<null>'))) AS estimated_employee_count,
           sum(total_overtime_paid) AS ot, sum(overtime_hours) AS hours
    FROM records GROUP BY agency_name
)
SELECT agency_name, estimated_employee_count,
       CAST(ot AS DECIMAL(24,2)) AS total_overtime_paid,
       CAST(hours AS DECIMAL(20,2)) AS total_overtime_hours,
       CAST(CAST(sign(CAST((ot) * 100 AS HUGEINT)) * ((2 * abs(CAST((ot) * 100 AS HUGEINT)) * 100 + CAST((CAST(estimated_employee_count AS DECIMAL(38,0))) * 100 AS HUGEINT)) // (2 * CAST((CAST(estimated_employee_count AS DECIMAL(38,0))) * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 100::DECIMAL(38,2) AS DECIMAL(18,2)) AS overtime_pay_per_estimated_employee,
       CAST(CAST(sign(CAST((hours) * 100 AS HUGEINT)) * ((2 * abs(CAST((hours) * 100 AS HUGEINT)) * 100 + CAST((CAST(estimated_employee_count AS DECIMAL(38,0))) * 100 AS HUGEINT)) // (2 * CAST((CAST(estimated_employee_count AS DECIMAL(38,0))) * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 100::DECIMAL(38,2) AS DECIMAL(18,2)) AS overtime_hours_per_estimated_employee
FROM per_agency WHERE estimated_employee_count >= 100
ORDER BY overtime_pay_per_estimated_employee DESC, agency_name LIMIT 15
