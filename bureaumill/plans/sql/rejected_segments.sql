SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment,
    array_to_string(list_sort(list_distinct(faults)), ',') AS failed_fields, t AS segment_text
FROM (
    SELECT *, CASE family
        WHEN 'address' THEN [
            if(length(STRIP(t[81:100])) <= 4, NULL, 'city'),
            if(length(STRIP(t[102:103])) = 2, NULL, 'province'),
            if(length(STRIP(t[105:110])) = 6, NULL, 'postal_code'),
            if(BLANK_OR_SIX_DIGITS(t[115:118] || t[112:113]), NULL, 'residence_since')
        ]
        WHEN 'name' THEN [
            if(BLANK(t[4:28]) OR NOT regexp_matches(t[4:28], '^ |[/*0-9]'), NULL, 'last_name'),
            if(BLANK(t[30:44]) OR NOT regexp_matches(t[30:44], '^ |[/*0-9]'), NULL, 'first_name'),
            if(BLANK(t[46:60]) OR NOT regexp_matches(t[46:60], '^ |[/*0-9]'),
                NULL, 'middle_name_initial'),
            if(BLANK(t[81:95]) OR NOT regexp_matches(t[81:95], '^ |[/*0-9]'), NULL, 'spouse_name'),
            if(t[62:63] IN ('SR', 'JR', 'XX', '1 ', '2 ', '3 ', '4 ', '  ', ''), NULL, 'suffix'),
            if(t[97:97] IN ('L', ' '), NULL, 'legal_name_change')
        ]
        WHEN 'death' THEN [
            if(regexp_full_match(t[7:10] || t[4:5], '[0-9]{6}'), NULL, 'subject_death_date')
        ]
        WHEN 'employment' THEN [
            if(BLANK_OR_SIX_DIGITS(t[96:99] || t[93:94]), NULL, 'date_employed'),
            if(BLANK_OR_SIX_DIGITS(t[104:107] || t[101:102]), NULL, 'date_verified'),
            if(BLANK_OR_SIX_DIGITS(t[123:126] || t[120:121]), NULL, 'date_left'),
            if(regexp_full_match(STRIP(t[81:88]), '\pL*'), NULL, 'city_of_employment'),
            if(regexp_full_match(STRIP(t[90:91]), '\pL*'), NULL, 'province_of_employment'),
            if(contains(t[111:118], '$'), NULL, 'monthly_salary')
        ]
        WHEN 'other_income' THEN [
            if(BLANK_OR_SIX_DIGITS(t[7:10] || t[4:5]), NULL, 'date_reported'),
            if(BLANK_OR_SIX_DIGITS(t[63:66] || t[60:61]), NULL, 'date_verified')
        ]
        WHEN 'bankruptcy' THEN [
            if(t[66:66] IN ('S', 'J', ' '), NULL, 'how_filed'),
            if(t[64:64] IN ('B', 'I', ' '), NULL, 'type_bankruptcy'),
            if(BLANK(t[102:143]) OR t[102:143] NOT LIKE ' %', NULL, 'case_number'),
            if(BLANK_OR_SIX_DIGITS(t[9:12] || t[6:7]), NULL, 'date_filed'),
            if(BLANK_OR_SIX_DIGITS(t[91:94] || t[88:89]), NULL, 'date_settled'),
            if(BLANK_OR_TWO_LETTERS(t[96:97]), NULL, 'narrative_code_1'),
            if(BLANK_OR_TWO_LETTERS(t[99:100]), NULL, 'narrative_code_2')
        ]
        WHEN 'collection' THEN [
            if(t[78:78] IN ('P', 'U', ' '), NULL, 'type'),
            if(BLANK_OR_SIX_DIGITS(t[9:12] || t[6:7]), NULL, 'date_reported'),
            if(BLANK_OR_SIX_DIGITS(t[95:98] || t[92:93]), NULL, 'date_paid'),
            if(BLANK_OR_SIX_DIGITS(t[103:106] || t[100:101]), NULL, 'date_last_payment'),
            if(BLANK_OR_MEMBER(t[53:62]), NULL, 'member_number'),
            if(BLANK(t[108:157]) OR t[108:157] NOT LIKE ' %',
                NULL, 'creditors_account_number_and_name'),
            if(BLANK_OR_TWO_LETTERS(t[81:82]), NULL, 'narrative_code_1'),
            if(BLANK_OR_TWO_LETTERS(t[84:85]), NULL, 'narrative_code_2')
        ]
        WHEN 'secured_loan' THEN [
            if(regexp_matches(STRIP(t[81:140]), '^([0-9]|$)'),
                NULL, 'creditors_name_address_amount'),
            if(BLANK_OR_SIX_DIGITS(t[9:12] || t[6:7]), NULL, 'date_filed'),
            if(BLANK_OR_SIX_DIGITS(t[70:73] || t[67:68]), NULL, 'maturity_date'),
            if(BLANK_OR_TWO_LETTERS(t[64:65]), NULL, 'industry_code'),
            if(BLANK_OR_TWO_LETTERS(t[74:76]), NULL, 'narrative_code_1'),
            if(BLANK_OR_TWO_LETTERS(t[78:79]), NULL, 'narrative_code_2')
        ]
        WHEN 'legal_item' THEN [
            if(t[71:71] IN ('A', 'J', 'F') OR t[81:81] IN ('D', 'S', 'T'), NULL, 'type_code'),
            if(t[71:71] IN ('A', 'J', 'F') OR t[81:81] IN ('D', 'S', 'T'), NULL, 'status_code'),
            if(NOT contains(t[64:69], chr(92)), NULL, 'amount'),
            if(t[14:33][1] NOT IN ('', ' '), NULL, 'name_court'),
            if(BLANK_OR_SIX_DIGITS(t[9:12] || t[6:7]), NULL, 'date_filed'),
            if(BLANK_OR_SIX_DIGITS(t[76:79] || t[73:74]), NULL, 'date_satisfied'),
            if(BLANK_OR_TWO_LETTERS(t[91:92]), NULL, 'narrative_code_1'),
            if(BLANK_OR_TWO_LETTERS(t[94:95]), NULL, 'narrative_code_2')
        ]
        WHEN 'marital_item' THEN [
            if(BLANK_OR_SIX_DIGITS(t[9:12] || t[6:7]), NULL, 'date_reported'),
            if(BLANK_OR_SIX_DIGITS(t[69:72] || t[66:67]), NULL, 'date_verified'),
            if(BLANK_OR_MEMBER(t[53:62]), NULL, 'member_number'),
            if(t[64:64] IN ('S', ' '), NULL, 'action_code')
        ]
        WHEN 'garnishment' THEN [
            if(BLANK_OR_SIX_DIGITS(t[9:12] || t[6:7]), NULL, 'date_reported'),
            if(BLANK_OR_SIX_DIGITS(t[68:71] || t[65:66]), NULL, 'date_satisfied'),
            if(BLANK_OR_SIX_DIGITS(t[76:79] || t[73:74]), NULL, 'date_checked')
        ]
        WHEN 'trade_check' THEN [
            if(t[7:7] = '*' OR t[6:6] IN ('I', 'J', 'U'), NULL, 'account_designator_code'),
            if(t[7:7] = '*' OR t[6:6] IN ('I', 'J', 'U'), NULL, 'autodata_indicator'),
            if(BLANK_OR_SIX_DIGITS(t[62:65] || t[59:60]), NULL, 'date_reported'),
            if(BLANK_OR_SIX_DIGITS(t[70:73] || t[67:68]), NULL, 'date_opened'),
            if(BLANK_OR_SIX_DIGITS(t[116:119] || t[113:114]), NULL, 'date_last_activity'),
            if(BLANK_OR_SIX_DIGITS(t[167:170] || t[164:165]), NULL, 'previous_high_date_1'),
            if(BLANK_OR_SIX_DIGITS(t[178:181] || t[175:176]), NULL, 'previous_high_date_2'),
            if(BLANK_OR_SIX_DIGITS(t[189:192] || t[186:187]), NULL, 'previous_high_date_3')
        ]
        WHEN 'chequing_saving' THEN [
            if(BLANK_OR_SIX_DIGITS(t[9:12] || t[6:7]), NULL, 'date_reported'),
            if(BLANK_OR_SIX_DIGITS(t[67:70] || t[64:65]), NULL, 'date_opened'),
            if(BLANK_OR_MEMBER(t[53:62]), NULL, 'member_number'),
            if(BLANK_OR_TWO_LETTERS(t[99:100]), NULL, 'narrative_code_1'),
            if(regexp_full_match(t[97:97], '[A-QS-Y ]?'), NULL, 'type_account'),
            if(regexp_full_match(t[102:102], '[ABCDQTUXZ ]?'), NULL, 'status_code')
        ]
        WHEN 'inquries' THEN [
            if(BLANK_OR_MEMBER(t[54:63]), NULL, 'member_number')
        ]
        WHEN 'local_special_service' THEN [
            if(BLANK_OR_SIX_DIGITS(t[4:10]), NULL, 'date_reported'),
            if(BLANK_OR_MEMBER(t[51:60]), NULL, 'member_number')
        ]
        WHEN 'consumer_declaration' THEN [
            if(BLANK_OR_SIX_DIGITS(t[7:10] || t[4:5]), NULL, 'date_reported'),
            if(BLANK_OR_SIX_DIGITS(t[15:18] || t[12:13]), NULL, 'date_purged')
        ]
        WHEN 'bureau_score' THEN [
            if(regexp_full_match(STRIP(t[4:8]), if(t[4] IN ('+', '-'), '.[0-9]+', '[0-9]+')),
                NULL, 'product_score')
        ]
    END AS faults
    FROM (SELECT *, segment_text AS t FROM hits)
)
WHERE list_count(faults) > 0
