WITH records(report_no, segment_code, order_in_segment, opened_month, number, amount, closed) AS (
    SELECT report_no, segment_code, order_in_segment,
        date_filed, case_number, amount_liability, date_settled FROM typed_bankruptcy
    UNION ALL SELECT report_no, segment_code, order_in_segment,
        date_reported, ledger_number, amount, date_paid FROM typed_collection
    UNION ALL SELECT report_no, segment_code, order_in_segment,
        date_filed, case_number, amount, date_satisfied FROM typed_legal_item
    UNION ALL SELECT report_no, segment_code, order_in_segment,
        date_reported, case_number, amount, date_satisfied FROM typed_garnishment
)
SELECT business_partner_id, segment_code, opened_month, STRIP(number) AS reference_no, amount,
    if(BLANK(closed), NULL, closed) AS closed_month,
    min(file_date) OVER record AS first_seen, max(file_date) OVER record AS last_seen
FROM records
JOIN reports USING (report_no)
WHERE business_partner_id IS NOT NULL AND NOT BLANK(opened_month)
WINDOW record AS (PARTITION BY business_partner_id, segment_code, opened_month, reference_no)
QUALIFY row_number() OVER (record ORDER BY report_no DESC, order_in_segment DESC) = 1
