SELECT family, strftime(file_date, '%Y-%m') AS file_month,
    count(*) AS n_flags,
    count(*) FILTER (found) AS n_found,
    count(*) FILTER (NOT found) AS n_dangling,
    count(DISTINCT report_no) AS n_headers,
    count(DISTINCT report_no) - count(DISTINCT report_no) FILTER (found) AS n_headers_all_dangling
FROM (SELECT *, match_flag IN (SELECT match_flag FROM raw_kept) AS found FROM flagged_hits)
GROUP BY family, file_month
