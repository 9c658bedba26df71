SELECT * REPLACE (
    AS_AMOUNT(monthly_salary) AS monthly_salary
)
FROM (
    SELECT
        report_no, id AS bus_ptnr, file_date,
        segment_text[4:37] AS occupation,
        segment_text[39:72] AS employer,
        segment_text[81:88] AS city_of_employment,
        segment_text[90:91] AS province_of_employment,
        segment_text[96:99] || segment_text[93:94] AS date_employed,
        segment_text[104:107] || segment_text[101:102] AS date_verified,
        segment_text[109:109] AS verification_status,
        regexp_replace(segment_text[111:118], 'NV$', '') AS monthly_salary,
        regexp_extract(segment_text[111:118], 'NV$') AS monthly_salary_indicator,
        segment_text[123:126] || segment_text[120:121] AS date_left,
        segment_code, segment_description, order_in_segment
    FROM hits
    WHERE family = 'employment'
)
WHERE BLANK_OR_SIX_DIGITS(date_employed)
    AND BLANK_OR_SIX_DIGITS(date_verified)
    AND BLANK_OR_SIX_DIGITS(date_left)
    AND regexp_full_match(STRIP(city_of_employment), '\pL*')
    AND regexp_full_match(STRIP(province_of_employment), '\pL*')
    AND contains(monthly_salary, '$')
