WITH gaps AS (
    SELECT report_no, segment_code, unnest(parts) AS part, generate_subscripts(parts, 1) AS n
    FROM (
        SELECT report_no, segment_code,
            array_pop_back(string_split(body, ' ' || segment_code || ' ')) AS parts
        FROM reports, (VALUES ('ZP'), ('ZR')) AS codes(segment_code)
    )
), located AS (
    SELECT report_no, segment_code, n AS order_in_segment,
        (sum(length(part) + 4) OVER (PARTITION BY report_no, segment_code ORDER BY n))::BIGINT - 3
            AS hit_offset
    FROM gaps
), dated AS (
    SELECT *, substr(body, hit_offset + 1, 80) AS hit, segment_code = 'ZP' AS is_phone,
        file_date >= if(is_phone, DATE '2024-02-15', DATE '2024-06-01') AS is_new
    FROM located JOIN reports USING (report_no)
)
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment,
    if(is_new, 2, 1) AS layout_version,
    hit[7:10] || hit[4:5] AS date_reported,
    CASE WHEN is_phone THEN hit[12:14] END AS telephone_area_code,
    CASE WHEN is_phone THEN hit[16:23] END AS telephone_number,
    CASE WHEN is_phone AND is_new THEN hit[25:25] END AS telephone_type,
    CASE WHEN NOT is_phone THEN hit[12:41] END AS payee,
    CASE WHEN NOT is_phone AND is_new THEN AS_AMOUNT(hit[43:48]) END AS amount
FROM dated
WHERE BLANK_OR_SIX_DIGITS(date_reported)
