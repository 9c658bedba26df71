SELECT table_name, strftime(file_date, '%Y-%m') AS file_month,
    count(*) AS n_rows, count(DISTINCT bus_ptnr) AS n_ids
FROM typed_rows
GROUP BY ALL
