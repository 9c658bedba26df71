-- The hits that the raw tables keep.
SELECT *
FROM flagged_hits
WHERE match_flag IN (
    SELECT match_flag FROM raw_address
    UNION ALL SELECT match_flag FROM raw_name
    UNION ALL SELECT match_flag FROM raw_death
    UNION ALL SELECT match_flag FROM raw_employment
    UNION ALL SELECT match_flag FROM raw_other_income
    UNION ALL SELECT match_flag FROM raw_bankruptcy
    UNION ALL SELECT match_flag FROM raw_collection
    UNION ALL SELECT match_flag FROM raw_secured_loan
    UNION ALL SELECT match_flag FROM raw_legal_item
    UNION ALL SELECT match_flag FROM raw_foreclosure
    UNION ALL SELECT match_flag FROM raw_non_responsibility
    UNION ALL SELECT match_flag FROM raw_marital_item
    UNION ALL SELECT match_flag FROM raw_tax_lien
    UNION ALL SELECT match_flag FROM raw_financial_counselor
    UNION ALL SELECT match_flag FROM raw_garnishment
    UNION ALL SELECT match_flag FROM raw_trade_check
    UNION ALL SELECT match_flag FROM raw_nonmember_trade_check
    UNION ALL SELECT match_flag FROM raw_chequing_saving
    UNION ALL SELECT match_flag FROM raw_foreign_bureau
    UNION ALL SELECT match_flag FROM raw_inquries
    UNION ALL SELECT match_flag FROM raw_local_special_service
    UNION ALL SELECT match_flag FROM raw_consumer_declaration
    UNION ALL SELECT match_flag FROM raw_bureau_score
)
