SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:10] AS date_reported,
        segment_text[12:18] AS date_purged,
        segment_text[20:79] AS declaration,
        segment_text[81:158] AS declaration_continued_1,
        segment_text[161:238] AS declaration_continued_2,
        segment_text[241:318] AS declaration_continued_3,
        segment_text[321:398] AS declaration_continued_4,
        segment_text[401:428] AS declaration_continued_end,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'consumer_declaration'
)
WHERE length(date_reported) = 7
    AND MONTH_SHAPED(date_reported)
