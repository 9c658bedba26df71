SELECT * REPLACE (
    AS_AMOUNT(amount) AS amount
)
FROM (
    SELECT
        report_no, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[9:12] || segment_text[6:7] AS date_reported,
        segment_text[14:33] AS name_court,
        segment_text[47:56] AS court_number,
        segment_text[58:63] AS amount,
        segment_text[68:71] || segment_text[65:66] AS date_satisfied,
        segment_text[76:79] || segment_text[73:74] AS date_checked,
        segment_text[81:82] AS narrative_code_1,
        segment_text[84:85] AS narrative_code_2,
        segment_text[87:128] AS case_number,
        segment_text[130:159] AS plaintiff,
        segment_text[161:172] AS plaintiff_continued,
        segment_text[174:213] AS garnishee,
        segment_text[215:280] AS defendant,
        segment_code, segment_description, order_in_segment
    FROM hits
    WHERE family = 'garnishment'
)
WHERE BLANK_OR_SIX_DIGITS(date_reported)
    AND BLANK_OR_SIX_DIGITS(date_satisfied)
    AND BLANK_OR_SIX_DIGITS(date_checked)
