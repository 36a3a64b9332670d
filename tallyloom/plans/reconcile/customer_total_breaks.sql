-- Customers whose stated order count or total spent disagrees with their current orders.
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), per AS (
  SELECT customer_id, count(*) AS n, sum(total_price) AS spent FROM o
  WHERE customer_id IS NOT NULL GROUP BY customer_id
), j AS (
  SELECT c.customer_id, c.orders_count, c.total_spent, coalesce(per.n, 0) AS n, coalesce(per.spent, 0) AS spent
  FROM shop_customers c LEFT JOIN per USING (customer_id)
)
SELECT customer_id, 'orders_count' AS "check", CAST(orders_count AS DECIMAL(38,2)) AS stated,
       CAST(n AS DECIMAL(38,2)) AS computed
FROM j WHERE orders_count IS DISTINCT FROM n
UNION ALL
SELECT customer_id, 'total_spent', CAST(total_spent AS DECIMAL(38,2)), CAST(spent AS DECIMAL(38,2))
FROM j WHERE total_spent IS NULL OR abs(total_spent - spent) > 0.01
