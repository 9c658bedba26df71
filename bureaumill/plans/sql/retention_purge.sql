WITH active AS (
    SELECT business_partner_id FROM reports WHERE file_date >= '2023-01-01'
    UNION
    SELECT business_partner_id FROM loan_applications WHERE applied_on >= '2023-01-01'
), fates AS (
    SELECT report_no, strftime(file_date, '%Y-%m') AS file_month,
        file_date < '2023-01-01' AND active.business_partner_id IS NULL AS expired
    FROM reports LEFT JOIN active ON reports.business_partner_id = active.business_partner_id
), stored AS (
    SELECT family AS table_name, report_no, match_flag
    FROM flagged_hits
    WHERE match_flag IN (SELECT match_flag FROM raw_kept)
    UNION ALL
    SELECT 'header', report_no, NULL FROM reports
)
SELECT table_name, file_month, count(*) FILTER (expired) AS n_removed,
    count(*) FILTER (NOT expired) AS n_kept, max(match_flag) FILTER (NOT expired) AS max_flag
FROM stored JOIN fates USING (report_no)
GROUP BY table_name, file_month
