-- Non-null count and percentage of every support ticket column.
WITH n AS (SELECT count(*) AS n FROM support_tickets), c AS (
  SELECT 'ticket_id' AS column_name, count(ticket_id) AS non_null FROM support_tickets
  UNION ALL SELECT 'created_at', count(created_at) FROM support_tickets
  UNION ALL SELECT 'customer_id', count(customer_id) FROM support_tickets
  UNION ALL SELECT 'related_order_id', count(related_order_id) FROM support_tickets
  UNION ALL SELECT 'related_product_id', count(related_product_id) FROM support_tickets
  UNION ALL SELECT 'category', count(category) FROM support_tickets
  UNION ALL SELECT 'channel', count(channel) FROM support_tickets
  UNION ALL SELECT 'resolved_by', count(resolved_by) FROM support_tickets
  UNION ALL SELECT 'resolution_time_minutes', count(resolution_time_minutes) FROM support_tickets
  UNION ALL SELECT 'satisfaction_rating', count(satisfaction_rating) FROM support_tickets
  UNION ALL SELECT 'messages', count(messages) FROM support_tickets
)
SELECT column_name, non_null, CASE WHEN n = 0 THEN 0.0 ELSE non_null * 100.0 / n END AS pct FROM c, n
