SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:13] AS street_number,
        segment_text[15:40] AS street_name_direction_apartment,
        segment_text[81:100] AS city,
        segment_text[102:103] AS province,
        segment_text[105:110] AS postal_code,
        segment_text[112:118] AS residence_since,
        segment_text[119:119] AS indicator_code,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'address'
)
WHERE length(STRIP(city)) <= 4
    AND length(STRIP(province)) = 2
    AND length(STRIP(postal_code)) = 6
