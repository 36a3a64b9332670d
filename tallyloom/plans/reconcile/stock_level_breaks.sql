-- Variants whose stated inventory is not the signed sum of all their movements.
WITH m AS (SELECT variant_id, sum(quantity_delta) AS computed FROM stock_movements GROUP BY variant_id)
SELECT v.variant_id, v.inventory_quantity AS stated, CAST(coalesce(m.computed, 0) AS BIGINT) AS computed
FROM product_variants v LEFT JOIN m USING (variant_id)
WHERE v.inventory_quantity IS DISTINCT FROM coalesce(m.computed, 0)
