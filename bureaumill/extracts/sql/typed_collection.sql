SELECT * REPLACE (
    AS_AMOUNT(amount) AS amount,
    AS_AMOUNT(balance) AS balance
)
FROM (
    SELECT
        report_no, id AS bus_ptnr, file_date,
        segment_text[4:4] AS foreign_bureau_code,
        segment_text[9:12] || segment_text[6:7] AS date_reported,
        segment_text[14:33] AS name_member,
        segment_text[53:62] AS member_number,
        segment_text[64:69] AS amount,
        segment_text[71:76] AS balance,
        segment_text[78:78] AS type,
        segment_text[81:82] AS narrative_code_1,
        segment_text[84:85] AS narrative_code_2,
        segment_text[87:88] AS industry_code,
        segment_text[90:90] AS reason_code,
        segment_text[95:98] || segment_text[92:93] AS date_paid,
        segment_text[103:106] || segment_text[100:101] AS date_last_payment,
        segment_text[108:157] AS creditors_account_number_and_name,
        segment_text[161:177] AS ledger_number,
        segment_code, segment_description, order_in_segment
    FROM hits
    WHERE family = 'collection'
)
WHERE type IN ('P', 'U', ' ')
    AND BLANK_OR_SIX_DIGITS(date_reported)
    AND BLANK_OR_SIX_DIGITS(date_paid)
    AND BLANK_OR_SIX_DIGITS(date_last_payment)
    AND BLANK_OR_MEMBER(member_number)
    AND (BLANK(creditors_account_number_and_name)
        OR creditors_account_number_and_name NOT LIKE ' %')
    AND BLANK_OR_TWO_LETTERS(narrative_code_1)
    AND BLANK_OR_TWO_LETTERS(narrative_code_2)
