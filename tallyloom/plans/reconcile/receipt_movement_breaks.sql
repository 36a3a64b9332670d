-- (received PO, variant) pairs whose received quantity differs from receipt movements.
WITH e AS (
  SELECT po_id, variant_id, sum(quantity_received) AS expected FROM po_lines
  WHERE po_id IN (SELECT po_id FROM purchase_orders WHERE status = 'received') GROUP BY ALL
), a AS (
  SELECT regexp_replace(reference_id, '^\s+|\s+$', '', 'g') AS ref, variant_id, sum(quantity_delta) AS actual
  FROM stock_movements WHERE type = 'po_receipt' GROUP BY ALL
)
SELECT e.po_id, e.variant_id, CAST(e.expected AS BIGINT) AS expected, CAST(coalesce(a.actual, 0) AS BIGINT) AS actual
FROM e LEFT JOIN a ON a.ref = e.po_id AND a.variant_id = e.variant_id
WHERE e.expected <> coalesce(a.actual, 0)
