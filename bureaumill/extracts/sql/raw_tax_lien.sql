SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[6:12] AS date_filed,
        segment_text[14:33] AS name_court,
        segment_text[47:56] AS court_number,
        segment_text[58:63] AS amount,
        segment_text[65:66] AS industry_code,
        segment_text[68:74] AS date_released,
        segment_text[81:87] AS date_verified,
        segment_text[89:90] AS narrative_code_1,
        segment_text[92:93] AS narrative_code_2,
        segment_text[95:136] AS case_number,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'tax_lien'
)
WHERE MONTH_SHAPED(date_filed)
    AND MONTH_SHAPED(date_released)
    AND MONTH_SHAPED(date_verified)
    AND length(STRIP(industry_code)) = 2
