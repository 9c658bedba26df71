SELECT 'raw' AS profile_name, family AS table_name FROM segment_codes
UNION SELECT 'typed', family FROM segment_codes WHERE is_typed
UNION VALUES ('raw', 'header'), ('typed', 'header')
