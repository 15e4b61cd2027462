-- employee_year_over_year: DuckDB statement of the answer, over views named after the tables.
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
SELECT first_name, last_name, middle_initial, agency_start_date,
       CAST(sum(total_compensation) FILTER (WHERE fiscal_year = 2024) AS DECIMAL(24,2)) AS compensation_2024,
       CAST(sum(total_compensation) FILTER (WHERE fiscal_year = 2025) AS DECIMAL(24,2)) AS compensation_2025,
       CAST(sum(total_overtime_paid) FILTER (WHERE fiscal_year = 2024) AS DECIMAL(24,2)) AS overtime_2024,
       CAST(sum(total_overtime_paid) FILTER (WHERE fiscal_year = 2025) AS DECIMAL(24,2)) AS overtime_2025,
       CAST(sum(total_compensation) FILTER (WHERE fiscal_year = 2025) - sum(total_compensation) FILTER (WHERE fiscal_year = 2024) AS DECIMAL(24,2)) AS compensation_change,
       CAST(sum(total_overtime_paid) FILTER (WHERE fiscal_year = 2025) - sum(total_overtime_paid) FILTER (WHERE fiscal_year = 2024) AS DECIMAL(24,2)) AS overtime_change
FROM records WHERE fiscal_year IN (2024, 2025)
GROUP BY first_name, last_name, middle_initial, agency_start_date
HAVING count(*) FILTER (WHERE fiscal_year = 2024) > 0 AND count(*) FILTER (WHERE fiscal_year = 2025) > 0
