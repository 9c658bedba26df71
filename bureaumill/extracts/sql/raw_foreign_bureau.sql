SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        if(segment_code = 'FB', segment_text[4:10], segment_text[4:13])
            AS date_reported_or_inquries,
        if(segment_code = 'FB', segment_text[12:12], '') AS foreign_bureau_code,
        if(segment_code = 'FB', segment_text[14:31], segment_text[15:32]) AS city_narrative,
        if(segment_code = 'FB', segment_text[33:72], segment_text[34:53]) AS province_narrative,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'foreign_bureau'
)
WHERE if(
    length(STRIP(date_reported_or_inquries)) = 7,
    MONTH_SHAPED(date_reported_or_inquries),
    DATE_SHAPED(date_reported_or_inquries)
)
