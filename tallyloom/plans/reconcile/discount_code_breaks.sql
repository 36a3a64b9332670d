WITH o AS (SELECT order_id, max_by(struct_pack(c := discount_code), updated_at).c AS code
           FROM shop_orders GROUP BY order_id),
u AS (SELECT trim(code, ' ' || chr(9) || chr(10) || chr(13)) AS code, count(*) AS n FROM o WHERE code IS NOT NULL GROUP BY 1)
SELECT d.code, d.usage_count, coalesce(u.n, 0) AS orders_using, d.usage_count - coalesce(u.n, 0) AS diff
FROM discount_codes d LEFT JOIN u ON u.code = d.code WHERE d.usage_count <> coalesce(u.n, 0)
