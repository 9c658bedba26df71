WITH observations AS (
    SELECT business_partner_id, STRIP(member_number) AS member, STRIP(account_number) AS account,
        date_trunc('month', reports.file_date) AS month,
        CAST(AS_INTEGER(rate_code) AS INTEGER) AS from_rate, balance
    FROM typed_trade_check
    JOIN reports USING (report_no)
    WHERE business_partner_id IS NOT NULL AND member <> '' AND account <> ''
        AND from_rate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY business_partner_id, member, account, month
        ORDER BY report_no DESC, order_in_segment DESC
    ) = 1
)
SELECT from_rate, to_rate, count(*) AS n_transitions,
    CAST(coalesce(sum(balance), 0) AS BIGINT) AS from_balance,
    count(*) / sum(count(*)) OVER (PARTITION BY from_rate) AS roll_share
FROM (
    SELECT *, lead(from_rate) OVER (
        PARTITION BY business_partner_id, member, account ORDER BY month
    ) AS to_rate
    FROM observations
)
WHERE to_rate IS NOT NULL
GROUP BY from_rate, to_rate
