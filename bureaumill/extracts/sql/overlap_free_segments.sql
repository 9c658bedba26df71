WITH RECURSIVE walk(report_no, order_in_report, hit_offset, hit_end) AS (
    SELECT report_no, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(319 AS BIGINT) FROM reports
    UNION ALL
    SELECT walk.report_no, walk.order_in_report + 1,
        min(hits.hit_offset), arg_min(hits.hit_offset + hits.width, hits.hit_offset)
    FROM walk
    JOIN hits ON hits.report_no = walk.report_no AND hits.hit_offset >= walk.hit_end
    GROUP BY walk.report_no, walk.order_in_report
)
SELECT walk.report_no, hits.id, hits.file_date, walk.order_in_report,
    arg_min(hits.segment_code, hits.hit_offset) AS segment_code,
    walk.hit_offset, count(*) - 1 AS n_swallowed
FROM walk
JOIN hits ON hits.report_no = walk.report_no
    AND hits.hit_offset >= walk.hit_offset AND hits.hit_offset < walk.hit_end
GROUP BY ALL
