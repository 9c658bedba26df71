SELECT application_id, id AS report_id, file_date,
    CAST(applied_on - file_date AS INTEGER) AS age_days, score, n_candidates
FROM (
    SELECT application_id, applied_on, max(report_no) AS report_no, count(report_no) AS n_candidates
    FROM loan_applications
    LEFT JOIN reports ON reports.business_partner_id = loan_applications.business_partner_id
        AND file_date BETWEEN applied_on - 90 AND applied_on
    GROUP BY application_id, applied_on
)
LEFT JOIN reports USING (report_no)
LEFT JOIN report_scores USING (report_no)
