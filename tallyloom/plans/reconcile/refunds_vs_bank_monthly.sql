-- Months where refunds issued differ from refund outflows on the bank statement.
WITH r AS (
  SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month, sum(coalesce(CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0)) AS v FROM refunds GROUP BY 1
), b AS (
  SELECT strftime(date, '%Y-%m') AS month, sum(abs(coalesce(CASE WHEN regexp_matches(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0))) AS v FROM bank_transactions
  WHERE contains(upper(description), 'SHOPIFY') AND contains(upper(description), 'REFUND') GROUP BY 1
)
SELECT month, CAST(coalesce(r.v, 0) AS DECIMAL(38,2)) AS refunds_total, CAST(coalesce(b.v, 0) AS DECIMAL(38,2)) AS bank_total
FROM r FULL OUTER JOIN b USING (month)
WHERE abs(coalesce(r.v, 0) - coalesce(b.v, 0)) > 0.01
