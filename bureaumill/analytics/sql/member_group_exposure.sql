WITH RECURSIVE owned AS (
    SELECT member_number, if(
        parent_member_number IN (SELECT member_number FROM bureau_members),
        parent_member_number, member_number
    ) AS owner
    FROM bureau_members
),
above(member_number, owner) AS (
    FROM owned
    UNION
    SELECT above.member_number, owned.owner
    FROM above
    JOIN owned ON owned.member_number = above.owner
),
-- The top of a chain owns itself, like every member of a loop.
member_groups AS (
    SELECT member_number, min(owner) AS group_member_number
    FROM above
    WHERE owner IN (SELECT owner FROM above WHERE owner = member_number)
    GROUP BY ALL
),
trades AS (
    SELECT STRIP(member_number) AS member_number, business_partner_id, balance
    FROM typed_trade_check
    JOIN latest_reports USING (report_no)
)
SELECT group_member_number, count(DISTINCT member_number) AS n_members,
    count(business_partner_id) AS n_trades, count(DISTINCT business_partner_id) AS n_partners,
    CAST(coalesce(sum(balance), 0) AS BIGINT) AS total_balance
FROM member_groups
LEFT JOIN trades USING (member_number)
GROUP BY ALL
