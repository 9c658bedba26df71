SELECT *
FROM (
    SELECT
        report_no, id AS bus_ptnr, file_date,
        segment_text[7:10] || segment_text[4:5] AS subject_death_date,
        segment_code, segment_description, order_in_segment
    FROM hits
    WHERE family = 'death'
)
WHERE regexp_full_match(subject_death_date, '[0-9]{6}')
