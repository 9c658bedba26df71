WITH renumbered AS (
    SELECT report_no, family, hit_no, match_flag IN (SELECT match_flag FROM raw_kept) AS found,
        match_flag[:-11]
            || printf('%010d', row_number() OVER (PARTITION BY family ORDER BY hit_no) - 1) AS flag
    FROM flagged_hits
    WHERE file_date BETWEEN '2021-01-01' AND '2024-09-30'
)
SELECT report_no, id, file_name, file_date, business_partner_id, family, count(flag) AS n_records,
    coalesce(string_agg(flag, ', ' ORDER BY hit_no), '') AS flag_list,
    count(*) FILTER (found) AS n_found
FROM reports
JOIN (VALUES ('trade_check'), ('address'), ('inquries')) AS chosen(family) ON true
LEFT JOIN renumbered USING (report_no, family)
WHERE file_date BETWEEN '2021-01-01' AND '2024-09-30'
GROUP BY ALL
