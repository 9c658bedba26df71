SELECT reports.id, reports.file_date, reports.file_name, typed_address.* EXCLUDE (file_date)
FROM reports
LEFT JOIN typed_address ON bus_ptnr = reports.id AND typed_address.file_date = reports.file_date
WHERE reports.file_date BETWEEN '2021-01-01' AND '2024-09-30'
