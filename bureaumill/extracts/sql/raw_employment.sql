SELECT *
FROM (
    SELECT
        report_no, match_flag, id AS bus_ptnr, file_date,
        segment_text[4:37] AS occupation,
        segment_text[39:72] AS employer,
        segment_text[81:88] AS city_of_employment,
        segment_text[90:91] AS province_of_employment,
        segment_text[93:99] AS date_employed,
        segment_text[101:107] AS date_verified,
        segment_text[109:109] AS verification_status,
        segment_text[111:118] AS monthly_salary_indicator,
        segment_text[120:126] AS date_left,
        segment_code, segment_description, order_in_segment
    FROM flagged_hits
    WHERE family = 'employment'
)
WHERE (BLANK(date_employed) OR MONTH_SHAPED(date_employed))
    AND (BLANK(date_verified) OR MONTH_SHAPED(date_verified))
    AND (BLANK(date_left) OR MONTH_SHAPED(date_left))
    AND regexp_full_match(STRIP(city_of_employment), '\pL*')
    AND regexp_full_match(STRIP(province_of_employment), '\pL*')
    AND contains(monthly_salary_indicator, '$')
