-- Each code after white space other than a space, as a report of its own in which a marker finds it.
WITH bodies AS (
    SELECT *, substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS text
    FROM raw_reports
    WHERE contains(file_raw_content, 'FULL')
),
gaps AS (
    SELECT id, file_name, file_date, business_partner_id, text, width,
        [length(piece) + 3 FOR piece IN string_split_regex(
            text, '(?:[\t-\r\x{85}]|[^\PZ ])' || segment_code
        )] AS strides
    FROM bodies
    JOIN segment_codes ON marker LIKE ' %' AND contains(text, segment_code || ' ')
)
SELECT id, file_name, file_date, business_partner_id, 'FULL ' || hidden AS file_raw_content
FROM (
    SELECT *, substr(text, CAST(list_sum(strides[:n]) AS BIGINT) - 1, width) AS hidden
    FROM (SELECT *, unnest(range(1, len(strides))) AS n FROM gaps)
)
