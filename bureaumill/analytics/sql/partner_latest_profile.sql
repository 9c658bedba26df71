WITH address AS (
    SELECT DISTINCT ON (report_no) report_no, province, postal_code
    FROM typed_address WHERE segment_code = 'CA' ORDER BY report_no, order_in_segment
),
job AS (
    SELECT DISTINCT ON (report_no) report_no, employer, monthly_salary
    FROM typed_employment WHERE segment_code = 'ES' ORDER BY report_no, order_in_segment
)
SELECT business_partner_id, n_reports, first_file_date, id, file_date,
    STRIP(last_name) AS last_name, STRIP(first_name) AS first_name,
    AS_DATE(subjects_birth_age_date) AS birth_date,
    STRIP(province) AS province, STRIP(postal_code) AS postal_code,
    STRIP(employer) AS employer, monthly_salary, score
FROM latest_reports
JOIN header_fields USING (report_no)
LEFT JOIN address USING (report_no)
LEFT JOIN job USING (report_no)
LEFT JOIN report_scores USING (report_no)
