WITH scored AS (
    SELECT strftime(file_date, '%Y-%m') AS file_month, score,
        least(greatest(floor(score / 50), 6), 17) AS own_bin
    FROM reports
    JOIN report_scores USING (report_no)
),
shares AS (
    SELECT file_month, bin, count(*) AS n_scored, avg(score) AS mean_score,
        (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 6) AS share,
        (
            SELECT (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 6)
            FROM scored WHERE file_month LIKE '2021-%'
        ) AS expected
    FROM (SELECT *, unnest(range(6, 18)) AS bin FROM scored)
    GROUP BY file_month, bin
)
SELECT file_month, n_scored, mean_score, sum((share - expected) * ln(share / expected)) AS psi
FROM shares
GROUP BY ALL
