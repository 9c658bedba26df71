SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:13] AS date_inquiry,
        segment_text[15:34] AS name_member,
        segment_text[36:38] AS telephone_area_code,
        segment_text[40:47] AS telephone_number,
        segment_text[49:52] AS extension,
        segment_text[54:63] AS member_number,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'inquries'
)
WHERE length(STRIP(date_inquiry)) <> 10 OR DATE_SHAPED(date_inquiry)
