-- (order, variant) pairs whose refunded units differ from return movements.
WITH parsed AS (
  SELECT refund_id, order_id,
         CASE WHEN json_valid(refund_line_items) AND json_type(refund_line_items) = 'ARRAY'
              THEN CAST(json_extract(refund_line_items, '$[*]') AS VARCHAR[]) END AS items
  FROM refunds
), units AS (
  SELECT order_id, unnest(items) AS item FROM parsed
), e AS (
  SELECT order_id, CASE WHEN starts_with(item, '"') THEN json_extract_string(item, '$') ELSE item END AS variant_id,
         count(*) AS expected
  FROM units GROUP BY ALL
), a AS (
  SELECT regexp_replace(reference_id, '^\s+|\s+$', '', 'g') AS ref, CAST(variant_id AS VARCHAR) AS variant_id,
         sum(quantity_delta) AS actual
  FROM stock_movements WHERE type = 'return' GROUP BY ALL
)
SELECT e.order_id, e.variant_id, CAST(e.expected AS BIGINT) AS expected, CAST(coalesce(a.actual, 0) AS BIGINT) AS actual
FROM e LEFT JOIN a ON a.ref = CAST(e.order_id AS VARCHAR) AND a.variant_id = e.variant_id
WHERE e.expected <> coalesce(a.actual, 0)
