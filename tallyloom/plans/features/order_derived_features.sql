-- Calendar, discount and price-component features per current order.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT order_id, CAST(month(timezone('UTC', created_at)) AS INTEGER) AS order_month,
       CAST(isodow(timezone('UTC', created_at)) - 1 AS INTEGER) AS order_dayofweek,
       CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS order_hour,
       CASE WHEN subtotal = 0 THEN 0.0 ELSE least(greatest(CAST(total_discounts AS DOUBLE) / CAST(subtotal AS DOUBLE), 0), 1) END AS discount_pct,
       CAST(subtotal + total_shipping + total_tax - total_discounts AS DOUBLE) AS price_components_sum,
       CAST(discount_code IS NOT NULL AS INTEGER) AS is_discounted
FROM o
