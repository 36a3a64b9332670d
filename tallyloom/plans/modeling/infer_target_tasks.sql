-- Task of each candidate target: text or 3-20 integer values is classification, then 2 values or 0/1 is binary.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
c AS (
  SELECT 'shop_orders' AS table_name, 'financial_status' AS column_name, count(DISTINCT financial_status) AS n, 'text' AS kind, 0 AS bad FROM o
  UNION ALL SELECT 'shop_orders', 'total_price', count(DISTINCT total_price), 'decimal', count(*) FILTER (WHERE total_price NOT IN (0, 1)) FROM o
  UNION ALL SELECT 'support_tickets', 'resolved_by', count(DISTINCT resolved_by), 'text', 0 FROM support_tickets
  UNION ALL SELECT 'support_tickets', 'category', count(DISTINCT category), 'text', 0 FROM support_tickets
  UNION ALL SELECT 'support_tickets', 'satisfaction_rating', count(DISTINCT satisfaction_rating), 'double', count(*) FILTER (WHERE satisfaction_rating NOT IN (0, 1)) FROM support_tickets
  UNION ALL SELECT 'support_tickets', 'resolution_time_minutes', count(DISTINCT resolution_time_minutes), 'double', count(*) FILTER (WHERE resolution_time_minutes NOT IN (0, 1)) FROM support_tickets
  UNION ALL SELECT 'shop_customers', 'orders_count', count(DISTINCT orders_count), 'integer', count(*) FILTER (WHERE orders_count NOT IN (0, 1)) FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'accepts_marketing', count(DISTINCT accepts_marketing), 'integer', count(*) FILTER (WHERE CAST(accepts_marketing AS INTEGER) NOT IN (0, 1)) FROM shop_customers
)
SELECT table_name, column_name, n AS n_distinct,
       CASE WHEN kind = 'text' OR (kind = 'integer' AND n BETWEEN 3 AND 20) THEN 'classification'
            WHEN n = 2 OR bad = 0 THEN 'binary' ELSE 'regression' END AS task
FROM c
