-- Sold variants that have no landed cost on any purchase-order line.
WITH l AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_item_id) = 1
)
SELECT variant_id, CAST(sum(quantity) AS BIGINT) AS units FROM l
WHERE variant_id NOT IN (SELECT variant_id FROM po_lines WHERE variant_id IS NOT NULL)
GROUP BY variant_id
