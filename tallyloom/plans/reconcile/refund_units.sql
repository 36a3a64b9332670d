-- One row per returned unit listed in each refund's JSON array of variant ids.
WITH parsed AS (
  SELECT refund_id, order_id,
         CASE WHEN json_valid(refund_line_items) AND json_type(refund_line_items) = 'ARRAY'
              THEN CAST(json_extract(refund_line_items, '$[*]') AS VARCHAR[]) END AS items
  FROM refunds
), units AS (
  SELECT refund_id, order_id, unnest(items) AS item, generate_subscripts(items, 1) AS unit_no FROM parsed
)
SELECT refund_id, CAST(unit_no AS INTEGER) AS unit_no, order_id,
       CASE WHEN starts_with(item, '"') THEN json_extract_string(item, '$') ELSE item END AS variant_id
FROM units
