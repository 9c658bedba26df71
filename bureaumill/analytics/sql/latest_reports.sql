SELECT *, count(*) OVER partner AS n_reports, min(file_date) OVER partner AS first_file_date
FROM reports
WHERE business_partner_id IS NOT NULL
WINDOW partner AS (PARTITION BY business_partner_id)
QUALIFY report_no = max(report_no) OVER partner
