SELECT * REPLACE (
    AS_DATE(date_inquiry) AS date_inquiry
)
FROM (
    SELECT
        report_no, id AS bus_ptnr, file_date,
        segment_text[4:13] AS date_inquiry,
        segment_text[15:32] AS city_narrative,
        segment_text[34:53] AS province_narrative,
        segment_code, segment_description, order_in_segment
    FROM hits
    WHERE segment_code = 'FI'
)
