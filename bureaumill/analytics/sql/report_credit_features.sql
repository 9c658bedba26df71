WITH trades AS (
    SELECT report_no, count(*) AS n, sum(balance) AS balance, sum(past_due) AS past_due,
        sum(terms) AS terms,
        sum(balance) FILTER (has_limit) / sum(high_credit) FILTER (has_limit) AS utilization,
        CAST(max(AS_INTEGER(rate_code)) AS INTEGER) AS worst_rate
    FROM (
        SELECT *, type_code = 'R' AND balance IS NOT NULL AND high_credit > 0 AS has_limit
        FROM typed_trade_check
    )
    GROUP BY report_no
),
inquiries AS (
    SELECT report_no, count(*) AS n FROM typed_inquries
    WHERE file_date - date_inquiry BETWEEN 0 AND 90 GROUP BY ALL
),
collections AS (
    SELECT report_no, count(*) AS n, sum(balance) AS balance FROM typed_collection GROUP BY ALL
),
bankruptcies AS (SELECT report_no, count(*) AS n FROM typed_bankruptcy GROUP BY ALL)
SELECT report_no, id, file_date, business_partner_id,
    coalesce(trades.n, 0) AS n_trades,
    CAST(coalesce(trades.balance, 0) AS BIGINT) AS total_balance,
    CAST(coalesce(past_due, 0) AS BIGINT) AS total_past_due,
    CAST(coalesce(terms, 0) AS BIGINT) AS monthly_payments,
    utilization AS revolving_utilization,
    worst_rate,
    coalesce(inquiries.n, 0) AS n_inquiries_90d,
    coalesce(collections.n, 0) AS n_collections,
    CAST(coalesce(collections.balance, 0) AS BIGINT) AS collection_balance,
    coalesce(bankruptcies.n, 0) AS n_bankruptcies,
    score
FROM reports
LEFT JOIN trades USING (report_no)
LEFT JOIN inquiries USING (report_no)
LEFT JOIN collections USING (report_no)
LEFT JOIN bankruptcies USING (report_no)
LEFT JOIN report_scores USING (report_no)
