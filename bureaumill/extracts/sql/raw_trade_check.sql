SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[6:6] AS account_designator_code,
        segment_text[7:7] AS autodata_indicator,
        segment_text[9:28] AS name_member,
        segment_text[30:32] AS telephone_area_code,
        segment_text[34:41] AS telephone_number,
        segment_text[43:46] AS extension,
        segment_text[48:57] AS member_number,
        segment_text[59:65] AS date_reported,
        segment_text[67:73] AS date_opened,
        segment_text[75:79] AS high_credit,
        segment_text[81:84] AS terms,
        segment_text[86:90] AS balance,
        segment_text[92:96] AS past_due,
        segment_text[98:98] AS type_code,
        segment_text[99:99] AS rate_code,
        segment_text[101:102] AS day_counter_30,
        segment_text[104:105] AS day_counter_60,
        segment_text[107:108] AS day_counter_90,
        segment_text[110:111] AS months_reviewed,
        segment_text[113:119] AS date_last_activity,
        segment_text[121:135] AS account_number,
        segment_text[162:162] AS previous_high_rate_1,
        segment_text[164:170] AS previous_high_date_1,
        segment_text[173:173] AS previous_high_rate_2,
        segment_text[175:181] AS previous_high_date_2,
        segment_text[184:184] AS previous_high_rate_3,
        segment_text[186:192] AS previous_high_date_3,
        segment_text[197:198] AS narrative_code_1,
        segment_text[200:201] AS narrative_code_2,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'trade_check'
)
WHERE autodata_indicator = '*' OR account_designator_code IN ('I', 'J', 'U')
