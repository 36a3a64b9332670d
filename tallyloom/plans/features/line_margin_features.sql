-- Landed cost at the first PO line and estimated gross margin per order line.
WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_item_id) = 1), c AS (SELECT variant_id, arg_min(landed_cost_per_unit_gbp, row_seq) AS cost FROM po_lines GROUP BY 1)
SELECT line_item_id, CAST(cost AS DOUBLE) AS landed_cost_per_unit_gbp,
       CASE WHEN cost IS NULL OR price = 0 THEN 0.0 ELSE (CAST(price AS DOUBLE) - CAST(cost AS DOUBLE)) / CAST(price AS DOUBLE) END AS gross_margin_est
FROM l LEFT JOIN c USING (variant_id)
