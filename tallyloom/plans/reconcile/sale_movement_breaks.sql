-- (order, variant) pairs whose line quantity is not matched by sale movements.
WITH l AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_item_id) = 1
), e AS (
  SELECT order_id, variant_id, sum(quantity) AS expected FROM l GROUP BY ALL
), a AS (
  SELECT regexp_replace(reference_id, '^\s+|\s+$', '', 'g') AS ref, variant_id, sum(abs(quantity_delta)) AS actual
  FROM stock_movements WHERE type = 'sale' GROUP BY ALL
)
SELECT e.order_id, e.variant_id, CAST(e.expected AS BIGINT) AS expected, CAST(coalesce(a.actual, 0) AS BIGINT) AS actual
FROM e LEFT JOIN a ON a.ref = CAST(e.order_id AS VARCHAR) AND a.variant_id = e.variant_id
WHERE e.expected <> coalesce(a.actual, 0)
