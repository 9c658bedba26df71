-- deliveries: own_merged_pieces
-- After any order of loads, stops and corrections, the tables equal those of one fresh load.
WITH stored AS (
    SELECT table_name, strftime(file_date, '%Y-%m') AS file_month, count(*) AS n_rows,
        count(DISTINCT bus_ptnr) AS n_ids, sum(order_in_segment) AS ordinal_sum,
        count(*) FILTER (bus_ptnr IN (SELECT id FROM winning_changes)) AS n_corrected
    FROM typed_rows
    GROUP BY table_name, file_month
), cells AS (
    SELECT table_name, strftime(file_date, '%Y-%m') AS file_month, sum(number) AS number_sum
    FROM converted_cells
    GROUP BY ALL
)
SELECT table_name, file_month, coalesce(n_rows, 0) AS n_rows, coalesce(n_ids, 0) AS n_ids,
    coalesce(n_corrected, 0) AS n_corrected,
    CAST(coalesce(ordinal_sum, 0) + coalesce(number_sum, 0) AS BIGINT) AS value_sum
FROM history_months
JOIN profile_tables ON profile_name = 'typed'
LEFT JOIN stored USING (table_name, file_month)
LEFT JOIN cells USING (table_name, file_month)
