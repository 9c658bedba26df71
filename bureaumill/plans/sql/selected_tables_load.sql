SELECT table_name, count(bus_ptnr) AS n_rows, count(DISTINCT bus_ptnr) AS n_ids,
    min(file_date) AS first_date, max(file_date) AS last_date
FROM (VALUES ('collection'), ('trade_check'), ('inquries'), ('bureau_score')) AS chosen(table_name)
LEFT JOIN (FROM typed_rows WHERE file_date BETWEEN '2021-01-01' AND '2024-09-30') USING (table_name)
GROUP BY ALL
