SELECT *
FROM (
    SELECT
        report_no, id AS bus_ptnr, file_date,
        segment_text[7:10] || segment_text[4:5] AS date_reported,
        segment_text[15:18] || segment_text[12:13] AS date_purged,
        segment_text[20:79] AS declaration,
        segment_text[81:158] AS declaration_continued_1,
        segment_text[161:238] AS declaration_continued_2,
        segment_text[241:318] AS declaration_continued_3,
        segment_text[321:398] AS declaration_continued_4,
        segment_text[401:428] AS declaration_continued_end,
        segment_code, segment_description, order_in_segment
    FROM hits
    WHERE family = 'consumer_declaration'
)
WHERE BLANK_OR_SIX_DIGITS(date_reported)
    AND BLANK_OR_SIX_DIGITS(date_purged)
