SELECT report_no, id, file_date, segment_code, count(*) AS n_hits
FROM hits
GROUP BY ALL
