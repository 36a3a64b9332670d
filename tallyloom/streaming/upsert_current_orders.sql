-- Current orders (latest updated_at per order_id) with the number of distinct versions seen.
WITH v AS (SELECT order_id, count(DISTINCT updated_at) AS versions FROM shop_orders GROUP BY order_id),
o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT o.*, v.versions FROM o JOIN v USING (order_id)
