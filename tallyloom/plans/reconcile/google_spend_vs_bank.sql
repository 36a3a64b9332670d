-- Months where Google ad spend differs from Google ad charges on the bank statement.
WITH s AS (
  SELECT strftime(date, '%Y-%m') AS month, sum(spend_gbp) AS v FROM ad_daily WHERE platform = 'google' GROUP BY 1
), b AS (
  SELECT strftime(date, '%Y-%m') AS month, sum(abs(coalesce(CASE WHEN regexp_matches(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0))) AS v FROM bank_transactions
  WHERE contains(upper(description), 'GOOGLE') AND contains(upper(description), 'ADS') GROUP BY 1
)
SELECT month, CAST(coalesce(s.v, 0) AS DECIMAL(38,2)) AS spend_total, CAST(coalesce(b.v, 0) AS DECIMAL(38,2)) AS bank_total
FROM s FULL OUTER JOIN b USING (month)
WHERE abs(coalesce(s.v, 0) - coalesce(b.v, 0)) > 0.01
