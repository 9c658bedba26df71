WITH renumbered AS (
    SELECT *, row_number() OVER (PARTITION BY family ORDER BY hit_no) - 1 AS run_no
    FROM flagged_hits
    WHERE file_date BETWEEN '2024-02-01' AND '2024-02-29'
),
stored AS (
    SELECT family AS table_name, id, match_flag[:-11] || printf('%010d', run_no) AS flag
    FROM renumbered
    WHERE match_flag IN (SELECT match_flag FROM raw_kept)
    UNION ALL
    SELECT 'header', id, NULL FROM scan_month
)
SELECT table_name, count(id) AS n_rows, count(DISTINCT id) AS n_ids, max(flag) AS max_flag
FROM profile_tables
LEFT JOIN stored USING (table_name)
WHERE profile_name = 'raw'
GROUP BY ALL
