SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[6:12] AS date_filed,
        segment_text[14:33] AS name_court,
        segment_text[53:62] AS court_number,
        segment_text[64:65] AS industry_code,
        segment_text[67:73] AS maturity_date,
        segment_text[74:76] AS narrative_code_1,
        segment_text[78:79] AS narrative_code_2,
        segment_text[81:140] AS creditors_name_address_amount,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'secured_loan'
)
WHERE length(STRIP(industry_code)) = 2
    AND (BLANK(date_filed) OR MONTH_SHAPED(date_filed))
    AND (BLANK(maturity_date) OR MONTH_SHAPED(maturity_date))
