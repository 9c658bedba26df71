SELECT *,
    CASE WHEN status = 'ok' THEN make_date(begin_year, begin_month, 1) END AS first_day,
    CASE WHEN status = 'ok' THEN
        last_day(make_date(coalesce(end_year, begin_year), coalesce(end_month, begin_month), 1))
    END AS last_day
FROM (
    SELECT *,
        CASE
            WHEN (profile_name IN ('raw', 'typed')) IS NOT TRUE THEN 'bad_profile'
            WHEN (begin_year BETWEEN 1 AND 9999 AND begin_month BETWEEN 1 AND 12) IS NOT TRUE
                THEN 'bad_begin'
            WHEN (end_year IS NULL) <> (end_month IS NULL) THEN 'half_end'
            WHEN end_year NOT BETWEEN 1 AND 9999 OR end_month NOT BETWEEN 1 AND 12 THEN 'bad_end'
            WHEN end_year * 12 + end_month < begin_year * 12 + begin_month THEN 'bad_end'
            ELSE 'ok'
        END AS status
    FROM load_runs
)
