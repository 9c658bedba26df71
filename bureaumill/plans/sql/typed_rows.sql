-- The rows of all typed tables, one below the other.
SELECT 'header' AS table_name, report_no, id AS bus_ptnr, file_date
FROM typed_header
UNION ALL BY NAME
SELECT family AS table_name, report_no, bus_ptnr, file_date, segment_code, order_in_segment
FROM (
    FROM typed_address
    UNION ALL BY NAME FROM typed_name
    UNION ALL BY NAME FROM typed_death
    UNION ALL BY NAME FROM typed_employment
    UNION ALL BY NAME FROM typed_other_income
    UNION ALL BY NAME FROM typed_bankruptcy
    UNION ALL BY NAME FROM typed_collection
    UNION ALL BY NAME FROM typed_secured_loan
    UNION ALL BY NAME FROM typed_legal_item
    UNION ALL BY NAME FROM typed_marital_item
    UNION ALL BY NAME FROM typed_garnishment
    UNION ALL BY NAME FROM typed_trade_check
    UNION ALL BY NAME FROM typed_chequing_saving
    UNION ALL BY NAME FROM typed_foreign_bureau
    UNION ALL BY NAME FROM typed_inquries
    UNION ALL BY NAME FROM typed_local_special_service
    UNION ALL BY NAME FROM typed_consumer_declaration
    UNION ALL BY NAME FROM typed_bureau_score
)
JOIN segment_codes USING (segment_code)
