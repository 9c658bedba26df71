SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:8] AS product_score,
        segment_text[10:11] AS first_reason_code,
        segment_text[13:14] AS second_reason_code,
        segment_text[16:17] AS third_reason_code,
        segment_text[19:20] AS fourth_reason_code,
        segment_text[22:22] AS reject_message_code,
        segment_text[27:28] AS reserved,
        segment_text[78:79] AS product_identifier,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'bureau_score'
)
WHERE regexp_full_match(
    STRIP(product_score),
    CASE WHEN product_score[1] IN ('+', '-') THEN '.[0-9]+' ELSE '[0-9]+' END
)
