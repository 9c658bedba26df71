-- One row per row of any table of either profile.
SELECT 'typed' AS profile_name, table_name, report_no, file_date FROM typed_rows
UNION ALL SELECT 'raw', family, report_no, file_date FROM raw_kept
UNION ALL SELECT 'raw', 'header', report_no, file_date FROM reports
