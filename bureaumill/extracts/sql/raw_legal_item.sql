SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[6:12] AS date_filed,
        segment_text[14:33] AS name_court,
        segment_text[53:62] AS court_number,
        segment_text[64:69] AS amount,
        segment_text[71:71] AS type_code,
        segment_text[73:79] AS date_satisfied,
        segment_text[81:81] AS status_code,
        segment_text[83:89] AS date_verified,
        segment_text[91:92] AS narrative_code_1,
        segment_text[94:95] AS narrative_code_2,
        segment_text[97:136] AS defendant,
        segment_text[138:159] AS case_number,
        segment_text[161:180] AS case_number_continued,
        segment_text[182:221] AS plaintiff,
        segment_text[241:300] AS laywer_name_address,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'legal_item'
)
WHERE (type_code IN ('A', 'J', 'F') OR status_code IN ('D', 'S', 'T'))
    AND NOT contains(amount, chr(92))
    AND name_court[1] NOT IN ('', ' ')
