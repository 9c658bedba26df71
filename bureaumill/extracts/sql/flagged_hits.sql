SELECT *,
    segment_code || id || strftime(file_date, '%Y%m%d') || printf('%010d', hit_no) AS match_flag
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY family ORDER BY report_no, slot, hit_offset) - 1 AS hit_no
    FROM hits
)
