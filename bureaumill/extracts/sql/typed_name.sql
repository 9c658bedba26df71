SELECT *
FROM (
    SELECT
        report_no, id AS bus_ptnr, file_date,
        segment_text[4:28] AS last_name,
        segment_text[30:44] AS first_name,
        segment_text[46:60] AS middle_name_initial,
        segment_text[62:63] AS suffix,
        segment_text[81:95] AS spouse_name,
        segment_text[97:97] AS legal_name_change,
        segment_code, segment_description, order_in_segment
    FROM hits
    WHERE family = 'name'
)
WHERE (BLANK(last_name) OR NOT regexp_matches(last_name, '^ |[/*0-9]'))
    AND (BLANK(first_name) OR NOT regexp_matches(first_name, '^ |[/*0-9]'))
    AND (BLANK(middle_name_initial) OR NOT regexp_matches(middle_name_initial, '^ |[/*0-9]'))
    AND (BLANK(spouse_name) OR NOT regexp_matches(spouse_name, '^ |[/*0-9]'))
    AND suffix IN ('SR', 'JR', 'XX', '1 ', '2 ', '3 ', '4 ', '  ', '')
    AND legal_name_change IN ('L', ' ')
