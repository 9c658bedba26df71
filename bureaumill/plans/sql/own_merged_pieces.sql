-- The merged report table, with each report cut into the pieces that are its own.
WITH bodies AS (
    SELECT *, substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS body
    FROM merge_report_corrections
    WHERE file_date IS NOT NULL AND contains(file_raw_content, 'FULL')
), words AS (
    SELECT id, (sum(length(part) + 5) OVER (PARTITION BY id ORDER BY n) - 5)::BIGINT AS start
    FROM (
        SELECT id, unnest(parts) AS part, generate_subscripts(parts, 1) AS n
        FROM (SELECT id, string_split(body, 'FULL ') AS parts FROM bodies)
    )
), pieces AS (
    SELECT id, file_name, file_date, business_partner_id, start,
        body[start + 1:lead(start, 1, length(body)) OVER (PARTITION BY id ORDER BY start)] AS piece
    FROM words JOIN bodies USING (id)
    WHERE substr(body, start + 161, 2) = 'SS' AND substr(body, start + 191, 2) = 'SO'
)
SELECT id, file_name, file_date, business_partner_id, piece AS file_raw_content
FROM pieces
QUALIFY STRIP(piece[6:17]) = first(STRIP(piece[6:17])) OVER (PARTITION BY id ORDER BY start)
