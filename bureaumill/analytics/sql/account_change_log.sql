WITH snapshots AS (
    SELECT *, lag(file_date) OVER by_day AS previous_date, lag(report_no) OVER by_day AS previous_no
    FROM (
        SELECT business_partner_id, file_date, max(report_no) AS report_no
        FROM reports WHERE business_partner_id IS NOT NULL GROUP BY ALL
    )
    WINDOW by_day AS (PARTITION BY business_partner_id ORDER BY file_date)
), accounts AS (
    SELECT report_no AS holder, STRIP(member_number) AS member, STRIP(account_number) AS account,
        arg_max({balance: balance, past_due: past_due, rate: rate_code}, order_in_segment) AS state
    FROM typed_trade_check
    WHERE member <> '' AND account <> ''
    GROUP BY ALL
), compared AS (
    SELECT business_partner_id, file_date, previous_date, member, account,
        any_value(state) FILTER (holder = previous_no) AS was,
        any_value(state) FILTER (holder = report_no) AS now
    FROM (SELECT *, unnest([report_no, previous_no]) AS holder FROM snapshots)
    JOIN accounts USING (holder)
    GROUP BY ALL
)
SELECT business_partner_id, file_date, member AS member_number, account AS account_number,
    CASE WHEN was IS NULL THEN 'appeared' WHEN now IS NULL THEN 'vanished' ELSE 'changed' END
        AS change_type,
    previous_date,
    was.balance AS old_balance, now.balance AS new_balance,
    was.past_due AS old_past_due, now.past_due AS new_past_due,
    was.rate AS old_rate_code, now.rate AS new_rate_code
FROM compared
WHERE was IS DISTINCT FROM now
