WITH stored AS (
    SELECT table_name, count(*) AS n_rows, count(DISTINCT bus_ptnr) AS n_ids,
        sum(order_in_segment) AS ordinal_sum
    FROM typed_rows
    WHERE file_date BETWEEN '2024-02-01' AND '2024-02-29'
    GROUP BY ALL
),
cells AS (
    SELECT table_name, count(*) FILTER (NOT is_converted) AS n_null_values,
        sum(number) AS number_sum
    FROM converted_cells
    WHERE file_date BETWEEN '2024-02-01' AND '2024-02-29'
    GROUP BY ALL
)
SELECT table_name, coalesce(n_rows, 0) AS n_rows, coalesce(n_ids, 0) AS n_ids,
    coalesce(n_null_values, 0) AS n_null_values,
    CAST(coalesce(ordinal_sum, 0) + coalesce(number_sum, 0) AS BIGINT) AS value_sum
FROM profile_tables
LEFT JOIN stored USING (table_name)
LEFT JOIN cells USING (table_name)
WHERE profile_name = 'typed'
