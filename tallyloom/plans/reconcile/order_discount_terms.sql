WITH o AS (SELECT order_id, max_by(struct_pack(c := discount_code), updated_at).c AS code FROM shop_orders GROUP BY order_id)
SELECT o.order_id, coalesce(d.type, 'none') AS discount_type, CAST(coalesce(d.value, 0) AS DECIMAL(18,2)) AS discount_value
FROM o LEFT JOIN discount_codes d ON d.code = o.code
