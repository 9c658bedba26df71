WITH compared AS (
    SELECT reports.file_date, segment_code, coalesce(n_hits, 0) AS found,
        TRY_CAST(segment_counter[2 * slot - 1:2 * slot] AS BIGINT) AS declared
    FROM reports
    JOIN header_fields USING (report_no)
    JOIN segment_codes ON true
    LEFT JOIN marker_counts USING (report_no, segment_code)
    WHERE regexp_full_match(segment_counter, '[0-9]{62}')
)
SELECT strftime(file_date, '%Y-%m') AS file_month, segment_code, count(*) AS n_reports,
    CAST(sum(declared) AS BIGINT) AS n_declared, CAST(sum(found) AS BIGINT) AS n_hits,
    count(*) FILTER (found > declared) AS n_reports_over,
    count(*) FILTER (found < declared) AS n_reports_under
FROM compared
GROUP BY file_month, segment_code
