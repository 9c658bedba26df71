SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[6:12] AS date_reported,
        segment_text[14:14] AS person_filling,
        segment_text[16:17] AS narrative_code_1,
        segment_text[19:20] AS narrative_code_2,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'non_responsibility'
)
WHERE MONTH_SHAPED(date_reported) OR person_filling IN ('S', 'W', 'B')
