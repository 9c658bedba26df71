SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:28] AS last_name,
        segment_text[30:44] AS first_name,
        segment_text[46:60] AS middle_name_initial,
        segment_text[62:63] AS suffix,
        segment_text[81:95] AS spouse_name,
        segment_text[97:97] AS legal_name_change,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'name'
)
