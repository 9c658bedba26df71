SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:10] AS date_reported,
        segment_text[12:17] AS income_amount_or_blank_if_not_avaiable,
        segment_text[19:58] AS income_source,
        segment_text[60:66] AS date_verified,
        segment_text[68:68] AS verification_status,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'other_income'
)
WHERE MONTH_SHAPED(date_reported)
    AND MONTH_SHAPED(date_verified)
