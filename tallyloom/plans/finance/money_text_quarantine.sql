-- Raw money values that do not read as plain numbers, with the 0 the rules use instead.
SELECT 'refunds' AS table_name, 'amount' AS column_name, refund_id AS row_id, amount AS raw_text, CAST(0 AS DECIMAL(18,4)) AS parsed_as
FROM refunds WHERE NOT coalesce(regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$'), false)
UNION ALL
SELECT 'bank_transactions', 'amount_gbp', row_seq, amount_gbp, 0 FROM bank_transactions
WHERE NOT coalesce(regexp_matches(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$'), false)
UNION ALL
SELECT 'bank_transactions', 'balance_gbp', row_seq, balance_gbp, 0 FROM bank_transactions
WHERE NOT coalesce(regexp_matches(regexp_replace(balance_gbp, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$'), false)
