-- One row per number or date cell of the typed tables.
WITH printed AS (
    SELECT table_name, column_name, typed_rows.file_date, kind,
        coalesce(segment_text, body[:319])[slice_start + 1:slice_end] AS slice
    FROM typed_rows
    JOIN converted_columns USING (table_name)
    JOIN reports USING (report_no)
    LEFT JOIN hits USING (report_no, segment_code, order_in_segment)
),
sources AS (
    SELECT *, if(kind = 'salary', regexp_replace(slice, 'NV$', ''), slice) AS source FROM printed
)
SELECT table_name, column_name, file_date, STRIP(source) AS stripped,
    CASE
        WHEN kind IN ('amount', 'salary') THEN AS_AMOUNT(source)
        WHEN kind = 'integer' THEN AS_INTEGER(source)
    END AS number,
    CASE kind
        WHEN 'date' THEN AS_DATE(source) IS NOT NULL
        WHEN 'rating' THEN AS_INTEGER(source) IS NOT NULL
        ELSE number IS NOT NULL
    END AS is_converted
FROM sources
