-- The later run keeps February. The earlier is refused, and its restart stores only January.
SELECT if(file_month = '2024-02', 'later', 'earlier') AS run_id, run_id = 'earlier' AS was_refused,
    table_name, file_month, n_rows
FROM typed_month_counts
WHERE table_name IN ('header', 'trade_check', 'inquries') AND file_month IN ('2024-01', '2024-02')
