SELECT *
FROM (
    SELECT
        report_no, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[9:12] || segment_text[6:7] AS date_reported,
        segment_text[14:33] AS name_court,
        segment_text[35:37] AS telephone_area_code,
        segment_text[39:46] AS telephone_number,
        segment_text[48:51] AS extension,
        segment_text[53:62] AS member_number,
        segment_text[64:64] AS action_code,
        segment_text[69:72] || segment_text[66:67] AS date_verified,
        segment_text[81:122] AS amount,
        segment_text[161:200] AS additional_details,
        segment_code, segment_description, order_in_segment
    FROM hits
    WHERE family = 'marital_item'
)
WHERE BLANK_OR_SIX_DIGITS(date_reported)
    AND BLANK_OR_SIX_DIGITS(date_verified)
    AND BLANK_OR_MEMBER(member_number)
    AND action_code IN ('S', ' ')
