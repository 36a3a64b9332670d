-- Bank rows whose stated balance is not the previous stated balance plus the row amount.
WITH b AS (
  SELECT account_id, row_seq, coalesce(CASE WHEN regexp_matches(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0) AS amount, coalesce(CASE WHEN regexp_matches(regexp_replace(balance_gbp, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(balance_gbp, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0) AS balance FROM bank_transactions
), p AS (
  SELECT *, lag(balance) OVER (PARTITION BY account_id ORDER BY row_seq) AS prev,
         lag(row_seq) OVER (PARTITION BY account_id ORDER BY row_seq) AS prev_seq
  FROM b
)
SELECT account_id, row_seq, CAST(prev + amount AS DECIMAL(38,2)) AS expected, CAST(balance AS DECIMAL(38,2)) AS stated
FROM p WHERE prev_seq IS NOT NULL AND abs(balance - (prev + amount)) > 0.01
