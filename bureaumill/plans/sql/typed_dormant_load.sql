SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment,
    CASE
        WHEN segment_code IN ('FO', 'NR', 'TL') THEN t[9:12] || t[6:7]
        WHEN segment_code = 'FC' THEN t[6:12]
        ELSE t[4:10]
    END AS first_month,
    CASE WHEN segment_code = 'TL' THEN AS_AMOUNT(t[58:63]) END AS amount
FROM (SELECT *, segment_text AS t FROM hits)
WHERE CASE segment_code
    WHEN 'FB' THEN true
    WHEN 'FO' THEN
        BLANK_OR_SIX_DIGITS(t[9:12] || t[6:7]) AND BLANK_OR_SIX_DIGITS(t[17:20] || t[14:15])
        AND BLANK_OR_TWO_LETTERS(t[22:23]) AND BLANK_OR_TWO_LETTERS(t[25:26])
    WHEN 'NR' THEN
        BLANK_OR_SIX_DIGITS(t[9:12] || t[6:7]) AND t[14] IN ('S', 'W', 'B')
        AND BLANK_OR_TWO_LETTERS(t[16:17]) AND BLANK_OR_TWO_LETTERS(t[19:20])
    WHEN 'TL' THEN
        BLANK_OR_SIX_DIGITS(t[9:12] || t[6:7]) AND BLANK_OR_SIX_DIGITS(t[71:74] || t[68:69])
        AND BLANK_OR_SIX_DIGITS(t[84:87] || t[81:82]) AND BLANK_OR_TWO_LETTERS(t[65:66])
        AND BLANK_OR_TWO_LETTERS(t[89:90]) AND BLANK_OR_TWO_LETTERS(t[92:93])
    WHEN 'FC' THEN
        BLANK_OR_SIX_DIGITS(t[6:12]) AND BLANK_OR_SIX_DIGITS(t[32:38])
        AND BLANK_OR_SIX_DIGITS(t[40:46]) AND t[54] IN ('S', 'I', 'V') AND BLANK_OR_MEMBER(t[14:23])
    WHEN 'NT' THEN BLANK_OR_SIX_DIGITS(t[4:10]) AND BLANK_OR_SIX_DIGITS(t[18:24])
END
