SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[6:12] AS date_reported,
        segment_text[14:23] AS member_number,
        segment_text[25:30] AS amount,
        segment_text[32:38] AS date_checked,
        segment_text[40:46] AS date_settled,
        segment_text[48:49] AS narrative_code_1,
        segment_text[51:52] AS narrative_code_2,
        segment_text[54:54] AS status_code,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'financial_counselor'
)
WHERE MONTH_SHAPED(date_reported)
    AND MONTH_SHAPED(date_checked)
    AND MONTH_SHAPED(date_settled)
    AND status_code IN ('S', 'I', 'V')
    AND BLANK_OR_MEMBER(member_number)
