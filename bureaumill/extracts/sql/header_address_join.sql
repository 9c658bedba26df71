SELECT reports.id, reports.file_date, reports.file_name, raw_address.* EXCLUDE (file_date)
FROM reports
LEFT JOIN raw_address ON bus_ptnr = reports.id AND raw_address.file_date = reports.file_date
