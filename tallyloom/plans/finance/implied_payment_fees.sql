-- Payment fees implied per month: order takings less refunds less payouts received.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
g AS (SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month, sum(total_price) AS v FROM o GROUP BY 1),
r AS (SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month, sum(coalesce(CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0)) AS v FROM refunds GROUP BY 1),
p AS (SELECT strftime(date, '%Y-%m') AS month, sum(coalesce(CASE WHEN regexp_matches(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(amount_gbp, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0)) AS v FROM bank_transactions
      WHERE contains(upper(description), 'SHOPIFY') AND contains(upper(description), 'PAYOUT') GROUP BY 1),
m AS (SELECT month FROM g UNION SELECT month FROM r UNION SELECT month FROM p)
SELECT m.month, CAST(coalesce(g.v, 0) AS DECIMAL(38,2)) AS gross, CAST(coalesce(r.v, 0) AS DECIMAL(38,2)) AS refunds,
       CAST(coalesce(p.v, 0) AS DECIMAL(38,2)) AS payouts,
       CAST(coalesce(g.v, 0) - coalesce(r.v, 0) - coalesce(p.v, 0) AS DECIMAL(38,2)) AS fees
FROM m LEFT JOIN g USING (month) LEFT JOIN r USING (month) LEFT JOIN p USING (month)
