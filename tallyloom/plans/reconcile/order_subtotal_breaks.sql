-- Orders whose stated subtotal differs from the sum of their lines by more than a penny.
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), l AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_item_id) = 1
), t AS (
  SELECT order_id, sum(price * quantity) AS computed FROM l GROUP BY order_id
)
SELECT o.order_id,
       CAST(o.subtotal AS DECIMAL(38,2)) AS stated,
       CAST(coalesce(t.computed, 0) AS DECIMAL(38,2)) AS computed,
       CAST(o.subtotal - coalesce(t.computed, 0) AS DECIMAL(38,2)) AS diff
FROM o LEFT JOIN t USING (order_id)
WHERE abs(o.subtotal - coalesce(t.computed, 0)) > 0.01
