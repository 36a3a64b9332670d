-- Exact median lead time over order lines, each line taking its variant's latest PO.
WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_item_id) = 1),
v AS (SELECT variant_id, arg_max(po_id, (po_id, row_seq)) AS po_id FROM po_lines GROUP BY variant_id),
x AS (SELECT p.lead_time_days AS lt FROM l JOIN v USING (variant_id) JOIN purchase_orders p USING (po_id) WHERE p.lead_time_days IS NOT NULL)
SELECT CAST(median(lt) AS DOUBLE) AS lead_time_median, count(lt) AS lines_used FROM x
