SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[6:12] AS date_filed,
        segment_text[14:33] AS name_court,
        segment_text[53:62] AS court_number,
        segment_text[64:64] AS type_bankruptcy,
        segment_text[66:66] AS how_filed,
        segment_text[68:68] AS deposition_codes,
        segment_text[70:75] AS amount_liability,
        segment_text[81:86] AS asset_amount,
        segment_text[88:94] AS date_settled,
        segment_text[96:97] AS narrative_code_1,
        segment_text[99:100] AS narrative_code_2,
        segment_text[102:143] AS case_number,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'bankruptcy'
)
WHERE how_filed IN ('S', 'J', ' ')
    AND type_bankruptcy IN ('B', 'I', ' ')
