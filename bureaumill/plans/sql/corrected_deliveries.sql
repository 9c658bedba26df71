SELECT id, file_name, file_date, business_partner_id, file_raw_content
FROM raw_reports
WHERE id NOT IN (SELECT id FROM winning_changes)
UNION ALL
SELECT id, file_name, file_date, business_partner_id, file_raw_content
FROM winning_changes
WHERE change_type = 'upsert'
