-- For accounts with no row breaks: closing balance against opening balance plus all amounts.
WITH b AS (
  SELECT account_id, row_seq, coalesce(CASE WHEN regexp_matches(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0) AS amount, coalesce(CASE WHEN regexp_matches(regexp_replace(balance_gbp, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(balance_gbp, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0) AS balance FROM bank_transactions
), p AS (
  SELECT *, lag(balance) OVER (PARTITION BY account_id ORDER BY row_seq) AS prev,
         lag(row_seq) OVER (PARTITION BY account_id ORDER BY row_seq) AS prev_seq
  FROM b
), broken AS (
  SELECT DISTINCT account_id FROM p WHERE prev_seq IS NOT NULL AND abs(balance - (prev + amount)) > 0.01
), per AS (
  SELECT account_id, arg_min(balance - amount, row_seq) AS opening, arg_max(balance, row_seq) AS closing,
         sum(amount) AS movement
  FROM b GROUP BY account_id
)
SELECT account_id, CAST(opening AS DECIMAL(38,2)) AS opening, CAST(movement AS DECIMAL(38,2)) AS movement,
       CAST(closing AS DECIMAL(38,2)) AS closing
FROM per WHERE account_id NOT IN (SELECT account_id FROM broken) AND abs(opening + movement - closing) > 0.01
