SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:10] AS subject_death_date,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'death'
)
WHERE MONTH_SHAPED(subject_death_date)
