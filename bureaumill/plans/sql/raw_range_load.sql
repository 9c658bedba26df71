WITH renumbered AS (
    SELECT *, row_number() OVER (PARTITION BY family ORDER BY hit_no) - 1 AS run_no
    FROM flagged_hits
    WHERE file_date BETWEEN '2021-01-01' AND '2024-09-30'
),
stored AS (
    SELECT family AS table_name, file_date, match_flag[:-11] || printf('%010d', run_no) AS flag
    FROM renumbered
    WHERE match_flag IN (SELECT match_flag FROM raw_kept)
    UNION ALL
    SELECT 'header', file_date, NULL FROM scan_range
)
SELECT table_name, strftime(file_date, '%Y-%m') AS file_month,
    count(*) AS n_rows, max(flag) AS max_flag
FROM stored
GROUP BY ALL
