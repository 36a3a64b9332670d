-- Value of positive stated stock at each variant's last landed cost.
WITH cost AS (SELECT variant_id, arg_max(landed_cost_per_unit_gbp, row_seq) AS cost FROM po_lines GROUP BY 1)
SELECT CAST(coalesce(sum(inventory_quantity * cost) FILTER (WHERE cost IS NOT NULL), 0) AS DECIMAL(38,4)) AS value,
       CAST(coalesce(sum(inventory_quantity) FILTER (WHERE cost IS NOT NULL), 0) AS BIGINT) AS units,
       count(*) FILTER (WHERE cost IS NULL) AS uncosted_variants
FROM product_variants v LEFT JOIN cost USING (variant_id) WHERE inventory_quantity > 0
