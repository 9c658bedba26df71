-- Splitting a body at one marker gives the gaps between that code's hits.
-- Their lengths add up to offsets.
WITH gaps AS (
    SELECT report_no, segment_code, marker,
        unnest(lengths) AS gap, generate_subscripts(lengths, 1) AS order_in_segment
    FROM (
        SELECT report_no, segment_code, marker,
            [length(piece) FOR piece IN array_pop_back(string_split(body, marker))] AS lengths
        FROM reports
        JOIN segment_codes ON contains(body, marker)
    )
),
located AS (
    SELECT report_no, segment_code, order_in_segment,
        CAST(sum(gap + length(marker)) OVER (
            PARTITION BY report_no, segment_code ORDER BY order_in_segment
        ) - 3 AS BIGINT) AS hit_offset
    FROM gaps
)
SELECT located.*, id, file_date, slot, width, family, segment_description, is_typed,
    substr(body, hit_offset + 1, width) AS segment_text
FROM located
JOIN reports USING (report_no)
JOIN segment_codes USING (segment_code)
