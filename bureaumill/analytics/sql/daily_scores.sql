-- Each partner's last scored report of each day.
SELECT business_partner_id, file_date, id, score
FROM reports
JOIN report_scores USING (report_no)
WHERE business_partner_id IS NOT NULL
QUALIFY report_no = max(report_no) OVER (PARTITION BY business_partner_id, file_date)
