-- Bank inflows and outflows per month and raw category.
WITH b AS (SELECT strftime(date, '%Y-%m') AS month, raw_category, coalesce(CASE WHEN regexp_matches(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0) AS a FROM bank_transactions)
SELECT month, raw_category,
       CAST(sum(CASE WHEN a > 0 THEN a ELSE 0 END) AS DECIMAL(38,2)) AS inflow,
       CAST(sum(CASE WHEN a < 0 THEN -a ELSE 0 END) AS DECIMAL(38,2)) AS outflow,
       CAST(sum(a) AS DECIMAL(38,2)) AS net, count(*) AS rows
FROM b GROUP BY ALL
