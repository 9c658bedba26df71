SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[6:12] AS foreign_bureau_code,
        segment_text[64:70] AS date_reported,
        segment_text[14:33] AS name_member,
        segment_text[35:37] AS telephone_area_code,
        segment_text[39:46] AS telephone_number,
        segment_text[48:51] AS extension,
        segment_text[53:62] AS member_number,
        segment_text[64:70] AS date_opened,
        segment_text[81:95] AS amount,
        segment_text[97:97] AS type_account,
        segment_text[99:100] AS narrative_code_1,
        segment_text[102:102] AS status_code,
        segment_text[104:118] AS nsf_information,
        segment_text[120:134] AS account_number,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'chequing_saving'
)
WHERE regexp_full_match(STRIP(telephone_area_code), '[0-9]*')
    AND BLANK_OR_MEMBER(member_number)
    AND regexp_full_match(type_account, '[A-QS-Y ]?')
    AND regexp_full_match(status_code, '[ABCDQTUXZ ]?')
