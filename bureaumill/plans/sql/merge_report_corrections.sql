SELECT id, file_name, file_date, business_partner_id, file_raw_content, change_id
FROM winning_changes
WHERE change_type = 'upsert'
UNION ALL
SELECT id, file_name, file_date, business_partner_id, file_raw_content, NULL
FROM raw_reports
WHERE id NOT IN (SELECT id FROM winning_changes)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY loaded_at DESC NULLS LAST, business_partner_id DESC NULLS LAST,
        file_date DESC NULLS LAST, file_name DESC NULLS LAST, file_raw_content DESC NULLS LAST
) = 1
