WITH cases AS (
    SELECT unnest([strftime(applied_on, '%Y'), 'all']) AS period, score, defaulted
    FROM application_report_asof JOIN loan_applications USING (application_id)
    WHERE score IS NOT NULL AND defaulted IS NOT NULL
), cutoffs AS (
    SELECT period, cutoff,
        count(*) FILTER (score >= cutoff) AS n_approved,
        count(*) FILTER (score >= cutoff AND defaulted) AS n_bad_approved,
        avg((score >= cutoff)::INT) AS approval_rate,
        avg((score >= cutoff)::INT) FILTER (NOT defaulted)
            - avg((score >= cutoff)::INT) FILTER (defaulted) AS gap
    FROM (SELECT DISTINCT period, score AS cutoff FROM cases) JOIN cases USING (period)
    GROUP BY ALL
), rankings AS (
    SELECT period, avg((sign(good.score - bad.score) + 1) / 2) AS auc
    FROM cases good JOIN cases bad USING (period)
    WHERE bad.defaulted AND NOT good.defaulted
    GROUP BY ALL
)
SELECT period, cutoff, n_approved, n_bad_approved, approval_rate,
    n_bad_approved / n_approved AS bad_rate, max(abs(gap)) OVER (PARTITION BY period) AS ks, auc
FROM cutoffs LEFT JOIN rankings USING (period)
