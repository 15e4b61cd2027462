-- profile_zero_hour_overtime: DuckDB statement of the answer, over views named after the tables.
SELECT count(*) FILTER (WHERE overtime_hours = 0 AND total_overtime_paid > 0) AS zero_hour_overtime_records,
       count(*) FILTER (WHERE total_overtime_paid > 0) AS overtime_records,
       CAST(count(*) FILTER (WHERE overtime_hours = 0 AND total_overtime_paid > 0) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE total_overtime_paid > 0), 0) AS share
FROM payroll_cleaned
