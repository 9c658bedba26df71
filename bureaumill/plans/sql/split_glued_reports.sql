WITH words AS (
    SELECT report_no, sum(length(part) + 5) OVER (PARTITION BY report_no ORDER BY n) - 5 AS place
    FROM (
        SELECT report_no, unnest(parts) AS part, generate_subscripts(parts, 1) AS n
        FROM (SELECT report_no, string_split(body, 'FULL ') AS parts FROM reports)
    )
), starts AS (
    SELECT report_no, place::BIGINT AS start
    FROM words JOIN reports USING (report_no)
    WHERE substr(body, start + 161, 2) = 'SS' AND substr(body, start + 191, 2) = 'SO'
), pieces AS (
    SELECT report_no, id, file_date, start, row_number() OVER in_order AS piece_no,
        body[coalesce(start, 0) + 1:lead(start, 1, length(body)) OVER in_order] AS piece_text
    FROM reports LEFT JOIN starts USING (report_no)
    WINDOW in_order AS (PARTITION BY report_no ORDER BY start)
)
SELECT id, file_date, piece_no, coalesce(start, 0) AS start_offset,
    STRIP(piece_text[6:17]) AS reference_no,
    CASE
        WHEN start IS NULL THEN 'no_header'
        WHEN reference_no = first(reference_no) OVER (PARTITION BY report_no ORDER BY piece_no)
            THEN 'own'
        ELSE 'foreign'
    END AS status,
    piece_text
FROM pieces
