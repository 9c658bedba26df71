-- Reports keep their order among all deliveries, so a sample holds the month's first few reports.
WITH month_deliveries AS (
    SELECT file_raw_content, row_number() OVER (
        ORDER BY business_partner_id NULLS FIRST, file_date, id, file_name NULLS FIRST,
            file_raw_content NULLS FIRST
    ) AS delivery_no
    FROM raw_reports
    WHERE file_date BETWEEN '2024-02-01' AND '2024-02-29'
),
sampled AS (
    SELECT report_no, delivery_no
    FROM (
        SELECT delivery_no, row_number() OVER (ORDER BY delivery_no) AS place
        FROM month_deliveries
        WHERE contains(file_raw_content, 'FULL')
    )
    JOIN (
        SELECT report_no, row_number() OVER (ORDER BY report_no) AS place
        FROM reports
        WHERE file_date BETWEEN '2024-02-01' AND '2024-02-29'
    ) USING (place)
)
SELECT profile_name, table_name,
    count(*) FILTER (delivery_no <= if(profile_name = 'raw', 20, 200)) AS n_rows
FROM profile_tables
LEFT JOIN profile_rows USING (profile_name, table_name)
LEFT JOIN sampled USING (report_no)
GROUP BY profile_name, table_name
