-- profile_nulls: DuckDB statement of the answer, over views named after the tables.
SELECT * FROM (SELECT 'fiscal_year' AS column_name, count(*) FILTER (WHERE fiscal_year IS NULL OR fiscal_year IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'payroll_number' AS column_name, count(*) FILTER (WHERE payroll_number IS NULL OR payroll_number IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'agency_name' AS column_name, count(*) FILTER (WHERE agency_name IS NULL OR agency_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL OR last_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL OR first_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'mid_init' AS column_name, count(*) FILTER (WHERE mid_init IS NULL OR mid_init IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'agency_start_date' AS column_name, count(*) FILTER (WHERE agency_start_date IS NULL OR agency_start_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'work_location_borough' AS column_name, count(*) FILTER (WHERE work_location_borough IS NULL OR work_location_borough IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'title_description' AS column_name, count(*) FILTER (WHERE title_description IS NULL OR title_description IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'leave_status_as_of_june_30' AS column_name, count(*) FILTER (WHERE leave_status_as_of_june_30 IS NULL OR leave_status_as_of_june_30 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'base_salary' AS column_name, count(*) FILTER (WHERE base_salary IS NULL OR base_salary IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'pay_basis' AS column_name, count(*) FILTER (WHERE pay_basis IS NULL OR pay_basis IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'regular_hours' AS column_name, count(*) FILTER (WHERE regular_hours IS NULL OR regular_hours IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'regular_gross_paid' AS column_name, count(*) FILTER (WHERE regular_gross_paid IS NULL OR regular_gross_paid IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'ot_hours' AS column_name, count(*) FILTER (WHERE ot_hours IS NULL OR ot_hours IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'total_ot_paid' AS column_name, count(*) FILTER (WHERE total_ot_paid IS NULL OR total_ot_paid IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'total_other_pay' AS column_name, count(*) FILTER (WHERE total_other_pay IS NULL OR total_other_pay IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'extract_batch' AS column_name, count(*) FILTER (WHERE extract_batch IS NULL OR extract_batch IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing_count FROM payroll_extract
UNION ALL SELECT 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS missing_count FROM payroll_extract)
