SELECT *
FROM report_corrections
WHERE change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
