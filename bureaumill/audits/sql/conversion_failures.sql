WITH counted AS (
    SELECT table_name, column_name, is_converted, stripped, count(*) AS n
    FROM converted_cells
    GROUP BY ALL
)
SELECT table_name, column_name,
    CAST(coalesce(sum(n) FILTER (is_converted), 0) AS BIGINT) AS n_converted,
    CAST(coalesce(sum(n) FILTER (stripped = ''), 0) AS BIGINT) AS n_blank,
    CAST(coalesce(sum(n) FILTER (NOT is_converted AND stripped <> ''), 0) AS BIGINT) AS n_failed,
    first(stripped ORDER BY n DESC, stripped) FILTER (NOT is_converted AND stripped <> '')
        AS top_failure
FROM converted_columns
LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
