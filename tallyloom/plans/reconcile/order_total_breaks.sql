-- Orders whose total is not subtotal - discounts + shipping + tax, beyond a penny.
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id,
       CAST(total_price AS DECIMAL(38,2)) AS stated,
       CAST(subtotal - total_discounts + total_shipping + total_tax AS DECIMAL(38,2)) AS computed,
       CAST(total_price - (subtotal - total_discounts + total_shipping + total_tax) AS DECIMAL(38,2)) AS diff
FROM o
WHERE abs(total_price - (subtotal - total_discounts + total_shipping + total_tax)) > 0.01
