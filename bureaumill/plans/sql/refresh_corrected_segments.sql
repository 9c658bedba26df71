-- deliveries: corrected_deliveries
-- Refreshed tables equal those of a fresh load of the corrected deliveries.
SELECT table_name, strftime(file_date, '%Y-%m') AS file_month, count(*) AS n_rows,
    count(*) FILTER (bus_ptnr IN (SELECT id FROM winning_changes)) AS n_corrected
FROM typed_rows
GROUP BY table_name, file_month
