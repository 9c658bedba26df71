SELECT *, count(*) OVER (
    PARTITION BY business_partner_id ORDER BY date_inquiry
    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
) AS n_in_30_days
FROM (
    SELECT business_partner_id, date_inquiry, STRIP(member_number) AS member_number,
        min(reports.file_date) AS first_seen, max(reports.file_date) AS last_seen,
        count(DISTINCT id) AS n_report_ids
    FROM typed_inquries
    JOIN reports USING (report_no)
    WHERE business_partner_id IS NOT NULL AND date_inquiry IS NOT NULL AND NOT BLANK(member_number)
    GROUP BY ALL
)
