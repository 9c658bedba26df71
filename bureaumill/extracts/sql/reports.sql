-- Deliveries with a date and a body, numbered in report order.
SELECT
    row_number() OVER (
        ORDER BY business_partner_id NULLS FIRST, file_date, id, file_name NULLS FIRST,
            file_raw_content
    ) AS report_no,
    *,
    substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS body
FROM raw_reports
WHERE file_date IS NOT NULL AND contains(file_raw_content, 'FULL')
