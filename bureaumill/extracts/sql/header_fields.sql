SELECT
    report_no,
    body[1:4] AS report_type,
    body[6:17] AS customer_reference_no,
    body[19:28] AS member_no,
    body[30:32] AS consumer_referral_no,
    body[35:35] AS ecoa_inquiry_type,
    body[37:37] AS output_format_code,
    body[42:42] AS hit_no_hit_designator,
    body[44:53] AS file_since_date,
    body[55:64] AS last_activity_date,
    body[66:75] AS this_report_date,
    body[81:105] AS last_name,
    body[107:121] AS first_name,
    body[123:137] AS middle_name_or_initial,
    body[139:140] AS suffixs,
    body[142:156] AS spouses_name,
    body[161:162] AS record_code_ss,
    body[163:171] AS subjects_sin,
    body[173:182] AS subjects_birth_age_date,
    body[191:192] AS record_code_so,
    body[203:205] AS total_no_of_inquiries,
    body[209:209] AS warning_message,
    body[211:211] AS alert_indicator_flag,
    body[241:302] AS segment_counter,
    body[313:314] AS alert_flag,
    body[316:316] AS deposit_flag,
    body[318:318] AS safescan_byte_1,
    body[319:319] AS safescan_is_byte_2
FROM reports
