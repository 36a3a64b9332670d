-- Product revenue, units and distinct orders per order month (lines with a known order and variant).
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_item_id) = 1)
SELECT strftime(timezone('UTC', o.created_at), '%Y-%m') AS month,
       CAST(sum(l.price * l.quantity) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(l.quantity) AS BIGINT) AS units, count(DISTINCT l.order_id) AS orders
FROM l JOIN o USING (order_id) JOIN product_variants v USING (variant_id)
GROUP BY 1
