WITH covering AS (
    SELECT profile_name, table_name, file_month, started_at
    FROM checked_runs
    JOIN profile_tables USING (profile_name)
    JOIN history_months ON CAST(file_month || '-01' AS DATE) BETWEEN first_day AND last_day
    WHERE debug_mode IS NOT TRUE AND list_contains(already_pushed, table_name)
),
cells AS (
    SELECT profile_name, table_name, file_month, count(covering.table_name) AS n_loads,
        list(started_at) AS starts
    FROM profile_tables
    JOIN history_months ON true
    LEFT JOIN covering USING (profile_name, table_name, file_month)
    GROUP BY ALL
)
SELECT profile_name, table_name, file_month, n_loads, count(report_no) AS n_reports,
    count(report_no) FILTER (len([start FOR start IN starts IF loaded_at <= start]) = 0) AS n_missed
FROM cells
LEFT JOIN reports ON strftime(file_date, '%Y-%m') = file_month
GROUP BY profile_name, table_name, file_month, n_loads
