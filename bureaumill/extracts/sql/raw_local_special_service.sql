SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:10] AS date_reported,
        segment_text[12:31] AS name_member,
        segment_text[33:35] AS telephone_area_code,
        segment_text[37:44] AS telephone_number,
        segment_text[46:49] AS extension,
        segment_text[51:60] AS member_number,
        segment_text[62:62] AS type_code,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'local_special_service'
)
WHERE length(STRIP(date_reported)) <> 7 OR MONTH_SHAPED(date_reported)
