SELECT file_month, table_name, coalesce(n_rows, 0) AS n_rows, coalesce(n_ids, 0) AS n_ids
FROM history_months
JOIN profile_tables ON profile_name = 'typed'
LEFT JOIN typed_month_counts USING (table_name, file_month)
