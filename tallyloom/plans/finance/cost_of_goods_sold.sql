-- Cost of units sold at last landed cost, with gross margin on discounted sales.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_item_id) = 1),
cost AS (SELECT variant_id, arg_max(landed_cost_per_unit_gbp, row_seq) AS cost FROM po_lines GROUP BY 1),
c AS (SELECT coalesce(sum(l.quantity * cost.cost), 0) AS cogs, count(*) FILTER (WHERE cost.cost IS NULL) AS uncosted
      FROM l LEFT JOIN cost USING (variant_id)),
s AS (SELECT coalesce(sum(subtotal - total_discounts), 0) AS sales FROM o)
SELECT CAST(cogs AS DECIMAL(38,4)) AS cogs, CAST(uncosted AS BIGINT) AS uncosted_lines, CAST(sales AS DECIMAL(38,2)) AS sales,
       CASE WHEN sales > 0 THEN CAST(round_even(CAST((sales - cogs) AS DOUBLE) / CAST(sales AS DOUBLE) * 100, 1) AS DECIMAL(10,1)) END AS margin_pct
FROM c, s
