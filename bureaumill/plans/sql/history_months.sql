SELECT strftime(month, '%Y-%m') AS file_month
FROM generate_series(DATE '2021-01-01', DATE '2024-09-01', INTERVAL 1 MONTH) AS months(month)
