-- deliveries: hidden_as_deliveries
SELECT strftime(hits.file_date, '%Y-%m') AS file_month, segment_code, count(*) AS n_hidden,
    count(raw_kept.report_no) AS n_lost_raw, count(typed_rows.report_no) AS n_lost_typed
FROM hits
LEFT JOIN raw_kept USING (report_no, segment_code, order_in_segment)
LEFT JOIN typed_rows USING (report_no, segment_code, order_in_segment)
WHERE hits.hit_offset = 5
GROUP BY ALL
