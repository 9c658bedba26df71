SELECT stage, tables.table_name, count(bus_ptnr) AS n_rows, count(DISTINCT bus_ptnr) AS n_ids,
    max(file_date) AS last_date
FROM (FROM profile_tables WHERE profile_name = 'typed') AS tables
JOIN (VALUES ('loaded'), ('stopped'), ('resumed'), ('replaced')) AS stages(stage) ON true
LEFT JOIN typed_rows ON typed_rows.table_name = tables.table_name
    AND file_date BETWEEN '2021-01-01' AND CASE
        WHEN stage = 'loaded' OR stage = 'stopped' AND tables.table_name NOT IN
            ('address', 'name', 'death', 'employment', 'other_income', 'bankruptcy')
        THEN DATE '2024-01-31'
        ELSE DATE '2024-09-30'
    END
GROUP BY ALL
