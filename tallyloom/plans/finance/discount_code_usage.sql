-- Orders and revenue per trimmed, case-sensitive discount code.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), c AS (SELECT regexp_replace(discount_code, '^\s+|\s+$', '', 'g') AS code, total_price FROM o)
SELECT code, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue FROM c
WHERE code IS NOT NULL AND code <> '' GROUP BY 1
