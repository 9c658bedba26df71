SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[6:12] AS date_reported,
        segment_text[14:33] AS name_court,
        segment_text[47:56] AS court_number,
        segment_text[58:63] AS amount,
        segment_text[65:71] AS date_satisfied,
        segment_text[73:79] AS date_checked,
        segment_text[81:82] AS narrative_code_1,
        segment_text[84:85] AS narrative_code_2,
        segment_text[87:128] AS case_number,
        segment_text[130:159] AS plaintiff,
        segment_text[161:172] AS plaintiff_continued,
        segment_text[174:213] AS garnishee,
        segment_text[215:280] AS defendant,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'garnishment'
)
WHERE (BLANK(date_reported) OR MONTH_SHAPED(date_reported))
    AND (BLANK(date_satisfied) OR MONTH_SHAPED(date_satisfied))
    AND (BLANK(date_checked) OR MONTH_SHAPED(date_checked))
