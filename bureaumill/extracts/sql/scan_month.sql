SELECT id, file_name, file_date, business_partner_id, body AS mfile
FROM reports
WHERE file_date BETWEEN '2024-02-01' AND '2024-02-29'
