-- Net sales less refunds less cost of units sold at last landed cost, per month.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_item_id) = 1),
cost AS (SELECT variant_id, arg_max(landed_cost_per_unit_gbp, row_seq) AS cost FROM po_lines GROUP BY 1),
s AS (SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month, sum(subtotal - total_discounts) AS v FROM o GROUP BY 1),
r AS (SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month, sum(coalesce(CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0)) AS v FROM refunds GROUP BY 1),
c AS (SELECT strftime(timezone('UTC', o.created_at), '%Y-%m') AS month, sum(coalesce(l.quantity * cost.cost, 0)) AS v
      FROM l JOIN o USING (order_id) LEFT JOIN cost USING (variant_id) GROUP BY 1),
m AS (SELECT month FROM s UNION SELECT month FROM r UNION SELECT month FROM c)
SELECT m.month, CAST(coalesce(s.v, 0) AS DECIMAL(38,2)) AS net_sales, CAST(coalesce(r.v, 0) AS DECIMAL(38,2)) AS refunds,
       CAST(coalesce(c.v, 0) AS DECIMAL(38,4)) AS cogs,
       CAST(coalesce(s.v, 0) - coalesce(r.v, 0) - coalesce(c.v, 0) AS DECIMAL(38,4)) AS gross_profit
FROM m LEFT JOIN s USING (month) LEFT JOIN r USING (month) LEFT JOIN c USING (month)
