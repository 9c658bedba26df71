-- The number and date columns of the typed tables, with their offsets.
FROM (VALUES
    ('header', 'file_since_date', 43, 53, 'date'),
    ('header', 'last_activity_date', 54, 64, 'date'),
    ('header', 'this_report_date', 65, 75, 'date'),
    ('header', 'subjects_birth_age_date', 172, 182, 'date'),
    ('employment', 'monthly_salary', 110, 118, 'salary'),
    ('other_income', 'income_amount', 11, 17, 'amount'),
    ('bankruptcy', 'amount_liability', 69, 75, 'amount'),
    ('bankruptcy', 'asset_amount', 80, 86, 'amount'),
    ('collection', 'amount', 63, 69, 'amount'),
    ('collection', 'balance', 70, 76, 'amount'),
    ('legal_item', 'amount', 63, 69, 'amount'),
    ('garnishment', 'amount', 57, 63, 'amount'),
    ('trade_check', 'high_credit', 74, 79, 'amount'),
    ('trade_check', 'terms', 80, 84, 'amount'),
    ('trade_check', 'balance', 85, 90, 'amount'),
    ('trade_check', 'past_due', 91, 96, 'amount'),
    ('trade_check', 'day_counter_30', 100, 102, 'integer'),
    ('trade_check', 'day_counter_60', 103, 105, 'integer'),
    ('trade_check', 'day_counter_90', 106, 108, 'integer'),
    ('trade_check', 'months_reviewed', 109, 111, 'integer'),
    ('trade_check', 'previous_high_rate_1', 161, 162, 'rating'),
    ('trade_check', 'previous_high_rate_2', 172, 173, 'rating'),
    ('trade_check', 'previous_high_rate_3', 183, 184, 'rating'),
    ('foreign_bureau', 'date_inquiry', 3, 13, 'date'),
    ('inquries', 'date_inquiry', 3, 13, 'date'),
    ('bureau_score', 'product_score', 3, 8, 'integer')
) AS columns(table_name, column_name, slice_start, slice_end, kind)
