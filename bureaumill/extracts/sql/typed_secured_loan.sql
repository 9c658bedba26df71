SELECT *
FROM (
    SELECT
        report_no, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[9:12] || segment_text[6:7] AS date_filed,
        segment_text[14:33] AS name_court,
        segment_text[53:62] AS court_number,
        segment_text[64:65] AS industry_code,
        segment_text[70:73] || segment_text[67:68] AS maturity_date,
        segment_text[74:76] AS narrative_code_1,
        segment_text[78:79] AS narrative_code_2,
        regexp_replace(segment_text[81:140], '^[\t-\r\x{85}\pZ]+', '')
            AS creditors_name_address_amount,
        segment_code, segment_description, order_in_segment
    FROM hits
    WHERE family = 'secured_loan'
)
WHERE regexp_matches(creditors_name_address_amount, '^([0-9]|$)')
    AND BLANK_OR_SIX_DIGITS(date_filed)
    AND BLANK_OR_SIX_DIGITS(maturity_date)
    AND BLANK_OR_TWO_LETTERS(industry_code)
    AND BLANK_OR_TWO_LETTERS(narrative_code_1)
    AND BLANK_OR_TWO_LETTERS(narrative_code_2)
