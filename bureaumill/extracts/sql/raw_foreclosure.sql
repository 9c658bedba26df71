SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[6:12] AS date_reported,
        segment_text[14:20] AS date_checked,
        segment_text[22:23] AS narrative_code_1,
        segment_text[25:26] AS narrative_code_2,
        segment_text[28:67] AS member_number_or_member_narrative,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'foreclosure'
)
WHERE MONTH_SHAPED(date_reported) OR MONTH_SHAPED(date_checked)
