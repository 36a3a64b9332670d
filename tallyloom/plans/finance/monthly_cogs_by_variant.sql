-- Units sold and their cost per order month and variant, at last landed cost.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_item_id) = 1),
cost AS (SELECT variant_id, arg_max(landed_cost_per_unit_gbp, row_seq) AS cost FROM po_lines GROUP BY 1),
sold AS (SELECT strftime(o.created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, l.variant_id, sum(l.quantity) AS units
         FROM l JOIN o USING (order_id) GROUP BY ALL)
SELECT sold.month, sold.variant_id, CAST(sold.units AS BIGINT) AS units, cost.cost AS unit_cost,
       CAST(sold.units * cost.cost AS DECIMAL(38,4)) AS cogs
FROM sold LEFT JOIN cost USING (variant_id)
