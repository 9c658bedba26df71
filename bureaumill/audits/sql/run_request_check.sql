SELECT run_id, status, first_day, last_day,
    CASE WHEN status = 'ok' THEN (
        SELECT count(*) FROM reports WHERE file_date BETWEEN first_day AND last_day
    ) END AS n_reports,
    CASE WHEN status = 'ok' THEN (
        SELECT count(DISTINCT name)
        FROM unnest(need_pushed) AS needed(name)
        WHERE name NOT IN (
            SELECT table_name FROM profile_tables WHERE profile_name = checked_runs.profile_name
        )
    ) END AS n_unknown_tables
FROM checked_runs
