-- Variant, product and order attributes per line by left joins.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_item_id) = 1)
SELECT l.line_item_id, l.quantity, CAST(l.price AS DOUBLE) AS price, CAST(v.price AS DOUBLE) AS variant_price, v.weight_grams,
       v.inventory_quantity, v.option1_value, v.option2_value, v.product_type, v.gender_segment, v.collection,
       o.utm_source, o.utm_medium, o.financial_status
FROM l LEFT JOIN product_variants v USING (variant_id) LEFT JOIN o USING (order_id)
