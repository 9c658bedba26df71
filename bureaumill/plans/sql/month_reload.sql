SELECT stage, table_name, file_month,
    n_rows * if(stage = 'appended' AND file_month = '2024-02', 2, 1) AS n_rows
FROM (SELECT *, unnest(['initial', 'appended', 'replaced']) AS stage FROM typed_month_counts)
WHERE table_name IN ('header', 'trade_check', 'inquries')
    AND file_month BETWEEN '2021-01' AND '2024-09'
