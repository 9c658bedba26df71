WITH judged AS (
    SELECT segment_code,
        raw_kept.report_no IS NOT NULL AS in_raw, typed_rows.report_no IS NOT NULL AS in_typed
    FROM hits
    LEFT JOIN raw_kept USING (report_no, segment_code, order_in_segment)
    LEFT JOIN typed_rows USING (report_no, segment_code, order_in_segment)
)
SELECT segment_code, family, count(in_raw) AS n_hits,
    count(*) FILTER (in_raw AND in_typed) AS n_both,
    count(*) FILTER (in_raw AND NOT in_typed) AS n_raw_only,
    count(*) FILTER (NOT in_raw AND in_typed) AS n_typed_only,
    count(*) FILTER (NOT in_raw AND NOT in_typed) AS n_neither
FROM segment_codes
LEFT JOIN judged USING (segment_code)
GROUP BY segment_code, family
