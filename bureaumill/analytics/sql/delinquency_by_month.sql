SELECT coalesce(month, 'all') AS file_month, coalesce(kind, 'all') AS account_type,
    count(*) AS n_trades, count(*) FILTER (past_due > 0) AS n_past_due,
    CAST(coalesce(sum(balance), 0) AS BIGINT) AS total_balance,
    CAST(coalesce(sum(past_due), 0) AS BIGINT) AS total_past_due,
    CASE WHEN total_balance > 0 THEN total_past_due / total_balance END AS past_due_share
FROM (
    SELECT *, strftime(file_date, '%Y-%m') AS month,
        if(type_code IN ('R', 'I', 'O', 'M'), type_code, 'other') AS kind
    FROM typed_trade_check
)
GROUP BY CUBE (month, kind)
HAVING count(*) > 0
