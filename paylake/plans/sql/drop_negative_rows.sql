-- drop_negative_rows: DuckDB statement of the answer, over views named after the tables.
SELECT * FROM payroll_cleaned
WHERE NOT (coalesce(base_salary < 0, false) OR coalesce(regular_hours < 0, false) OR coalesce(regular_gross_paid < 0, false)
        OR coalesce(overtime_hours < 0, false) OR coalesce(total_overtime_paid < 0, false) OR coalesce(total_other_pay < 0, false))
