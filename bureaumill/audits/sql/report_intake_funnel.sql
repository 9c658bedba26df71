SELECT coalesce(strftime(file_date, '%Y-%m'), 'none') AS file_month,
    count(*) AS n_rows,
    count(DISTINCT id) AS n_ids,
    count(*) FILTER (file_raw_content IS NULL) AS n_null_text,
    count(*) FILTER (body_start = 0) AS n_no_body,
    count(*) FILTER (body_start > 0) AS n_with_body,
    count(*) FILTER (body_start > 0 AND length(file_raw_content) - body_start + 1 < 319)
        AS n_short_header,
    count(*) - count(DISTINCT (id, file_name, file_date, business_partner_id, file_raw_content))
        AS n_repeats,
    count(*) FILTER (date_trunc('month', loaded_at) > date_trunc('month', file_date)) AS n_late
FROM (SELECT *, strpos(file_raw_content, 'FULL') AS body_start FROM raw_reports)
GROUP BY file_month
