SELECT *
FROM (
    SELECT
        report_no, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[9:12] || segment_text[6:7] AS date_reported,
        segment_text[14:33] AS name_member,
        segment_text[35:37] AS telephone_area_code,
        segment_text[39:46] AS telephone_number,
        segment_text[48:51] AS extension,
        segment_text[53:62] AS member_number,
        segment_text[67:70] || segment_text[64:65] AS date_opened,
        segment_text[81:95] AS amount,
        segment_text[97:97] AS type_account,
        segment_text[99:100] AS narrative_code_1,
        segment_text[102:102] AS status_code,
        segment_text[104:118] AS nsf_information,
        segment_text[120:134] AS account_number,
        segment_code, segment_description, order_in_segment
    FROM hits
    WHERE family = 'chequing_saving'
)
WHERE BLANK_OR_SIX_DIGITS(date_reported)
    AND BLANK_OR_SIX_DIGITS(date_opened)
    AND BLANK_OR_MEMBER(member_number)
    AND BLANK_OR_TWO_LETTERS(narrative_code_1)
    AND regexp_full_match(type_account, '[A-QS-Y ]?')
    AND regexp_full_match(status_code, '[ABCDQTUXZ ]?')
