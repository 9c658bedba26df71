SELECT CAST(floor(score / 50) * 50 AS BIGINT) AS from_band,
    CAST(floor(next_score / 50) * 50 AS BIGINT) AS to_band,
    count(*) AS n_moves, count(DISTINCT business_partner_id) AS n_partners,
    avg(next_score - score) AS mean_change, avg(next_date - file_date) AS mean_days
FROM (
    SELECT *, lead(score) OVER days AS next_score, lead(file_date) OVER days AS next_date
    FROM daily_scores
    WINDOW days AS (PARTITION BY business_partner_id ORDER BY file_date)
)
WHERE next_date IS NOT NULL
GROUP BY ALL
