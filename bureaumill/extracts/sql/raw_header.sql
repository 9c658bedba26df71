WITH lists AS (
    SELECT
        report_no,
        map(list(family), list(n_flags)) AS counts,
        map(list(family), list(flags)) AS flags
    FROM (
        SELECT report_no, family, count(*) AS n_flags,
            string_agg(match_flag, ', ' ORDER BY hit_no) AS flags
        FROM flagged_hits
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    id, file_name, file_date, business_partner_id, file_raw_content, header_fields.*,
    coalesce(counts['address'], 0) AS address_nrecords,
    coalesce(flags['address'], '') AS address_flag,
    coalesce(counts['name'], 0) AS name_nrecords,
    coalesce(flags['name'], '') AS name_flag,
    coalesce(counts['death'], 0) AS death_nrecords,
    coalesce(flags['death'], '') AS death_flag,
    coalesce(counts['employment'], 0) AS employment_nrecords,
    coalesce(flags['employment'], '') AS employment_flag,
    coalesce(counts['other_income'], 0) AS other_income_nrecords,
    coalesce(flags['other_income'], '') AS other_income_flag,
    coalesce(counts['bankruptcy'], 0) AS bankruptcy_nrecords,
    coalesce(flags['bankruptcy'], '') AS bankruptcy_flag,
    coalesce(counts['collection'], 0) AS collection_nrecords,
    coalesce(flags['collection'], '') AS collection_flag,
    coalesce(counts['secured_loan'], 0) AS secured_loan_nrecords,
    coalesce(flags['secured_loan'], '') AS secured_loan_flag,
    coalesce(counts['legal_item'], 0) AS legal_item_nrecords,
    coalesce(flags['legal_item'], '') AS legal_item_flag,
    coalesce(counts['foreclosure'], 0) AS foreclosure_nrecords,
    coalesce(flags['foreclosure'], '') AS foreclosure_flag,
    coalesce(counts['non_responsibility'], 0) AS non_responsibility_nrecords,
    coalesce(flags['non_responsibility'], '') AS non_responsibility_flag,
    coalesce(counts['marital_item'], 0) AS marital_item_nrecords,
    coalesce(flags['marital_item'], '') AS marital_item_flag,
    coalesce(counts['tax_lien'], 0) AS tax_lien_nrecords,
    coalesce(flags['tax_lien'], '') AS tax_lien_flag,
    coalesce(counts['financial_counselor'], 0) AS financial_counselor_nrecords,
    coalesce(flags['financial_counselor'], '') AS financial_counselor_flag,
    coalesce(counts['garnishment'], 0) AS garnishment_nrecords,
    coalesce(flags['garnishment'], '') AS garnishment_flag,
    coalesce(counts['trade_check'], 0) AS trade_check_nrecords,
    coalesce(flags['trade_check'], '') AS trade_check_flag,
    coalesce(counts['nonmember_trade_check'], 0) AS nonmember_trade_check_nrecords,
    coalesce(flags['nonmember_trade_check'], '') AS nonmember_trade_check_flag,
    coalesce(counts['chequing_saving'], 0) AS chequing_saving_nrecords,
    coalesce(flags['chequing_saving'], '') AS chequing_saving_flag,
    coalesce(counts['foreign_bureau'], 0) AS foreign_bureau_nrecords,
    coalesce(flags['foreign_bureau'], '') AS foreign_bureau_flag,
    coalesce(counts['inquries'], 0) AS inquries_nrecords,
    coalesce(flags['inquries'], '') AS inquries_flag,
    coalesce(counts['local_special_service'], 0) AS local_special_service_nrecords,
    coalesce(flags['local_special_service'], '') AS local_special_service_flag,
    coalesce(counts['consumer_declaration'], 0) AS consumer_declaration_nrecords,
    coalesce(flags['consumer_declaration'], '') AS consumer_declaration_flag,
    coalesce(counts['bureau_score'], 0) AS bureau_score_nrecords,
    coalesce(flags['bureau_score'], '') AS bureau_score_flag
FROM reports
JOIN header_fields USING (report_no)
LEFT JOIN lists USING (report_no)
