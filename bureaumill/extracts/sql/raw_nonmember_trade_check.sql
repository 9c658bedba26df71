SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:10] AS date_reported,
        segment_text[12:12] AS type_code,
        segment_text[14:14] AS rating_code_0_or_greater,
        segment_text[16:16] AS rating_code_less_than_0,
        segment_text[18:24] AS date_opened,
        segment_text[26:27] AS narrative_code_1,
        segment_text[29:30] AS narrative_code_2,
        segment_text[32:71] AS customer_narrative,
        segment_text[72:78] AS high_credit_amount,
        segment_text[81:86] AS balance,
        segment_text[88:93] AS past_due_amount,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'nonmember_trade_check'
)
WHERE MONTH_SHAPED(date_reported)
    AND MONTH_SHAPED(date_opened)
