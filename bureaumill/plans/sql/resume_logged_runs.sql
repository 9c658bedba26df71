SELECT run_id, profile_tables.table_name, checked_runs.profile_name, count(report_no) AS n_rows
FROM checked_runs
JOIN profile_tables USING (profile_name)
LEFT JOIN profile_rows ON profile_rows.profile_name = checked_runs.profile_name
    AND profile_rows.table_name = profile_tables.table_name
    AND file_date BETWEEN first_day AND last_day
WHERE status = 'ok' AND debug_mode IS NOT TRUE
    AND list_contains(need_pushed, profile_tables.table_name)
    AND list_contains(already_pushed, profile_tables.table_name) IS NOT TRUE
GROUP BY ALL
