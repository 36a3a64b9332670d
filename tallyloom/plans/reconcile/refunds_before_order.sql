-- Refunds dated strictly before the order they refund.
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT r.refund_id, r.order_id, r.created_at AS refund_at, o.created_at AS order_at
FROM refunds r JOIN o USING (order_id)
WHERE r.created_at < o.created_at
