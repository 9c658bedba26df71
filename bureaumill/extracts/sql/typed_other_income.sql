SELECT * REPLACE (
    AS_AMOUNT(income_amount) AS income_amount
)
FROM (
    SELECT
        report_no, id AS bus_ptnr, file_date,
        segment_text[7:10] || segment_text[4:5] AS date_reported,
        segment_text[12:17] AS income_amount,
        segment_text[19:58] AS income_source,
        segment_text[63:66] || segment_text[60:61] AS date_verified,
        segment_text[68:68] AS verification_status,
        segment_code, segment_description, order_in_segment
    FROM hits
    WHERE family = 'other_income'
)
WHERE BLANK_OR_SIX_DIGITS(date_reported)
    AND BLANK_OR_SIX_DIGITS(date_verified)
