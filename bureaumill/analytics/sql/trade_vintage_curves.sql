WITH observations AS (
    SELECT business_partner_id, STRIP(member_number) AS member, STRIP(account_number) AS account,
        date_opened, rate_code >= '3' AS is_bad,
        12 * (AS_INTEGER(date_reported[1:4]) - AS_INTEGER(date_opened[1:4]))
            + AS_INTEGER(date_reported[5:6]) - AS_INTEGER(date_opened[5:6]) AS age
    FROM typed_trade_check
    JOIN reports USING (report_no)
    WHERE business_partner_id IS NOT NULL AND member <> '' AND account <> '' AND age >= 0
        AND regexp_full_match(rate_code, '[0-9]')
        AND regexp_full_match(date_opened, '[0-9]{4}(0[1-9]|1[0-2])')
        AND regexp_full_match(date_reported, '[0-9]{4}(0[1-9]|1[0-2])')
), accounts AS (
    SELECT date_opened[1:4]::INTEGER AS vintage, min(age) AS entry, bool_or(is_bad) AS went_bad,
        coalesce(min(age) FILTER (is_bad), max(age)) AS exit
    FROM observations
    GROUP BY business_partner_id, member, account, date_opened
    HAVING entry < exit
), counted AS (
    SELECT vintage, age_months, count(*) AS n_at_risk,
        count(*) FILTER (exit = age_months AND went_bad) AS n_bad,
        count(*) FILTER (exit = age_months AND NOT went_bad) AS n_good
    FROM (SELECT DISTINCT vintage, exit::INTEGER AS age_months FROM accounts)
    JOIN accounts USING (vintage)
    WHERE entry < age_months AND age_months <= exit
    GROUP BY vintage, age_months
)
SELECT *, 1 - product(1 - n_bad / n_at_risk) OVER (PARTITION BY vintage ORDER BY age_months)
    AS cumulative_bad_rate
FROM counted
