WITH o AS (SELECT DISTINCT ON (order_id) order_id, created_at FROM shop_orders ORDER BY order_id, updated_at DESC),
l AS (SELECT DISTINCT line_item_id, order_id, variant_id, quantity FROM order_lines),
sold AS (SELECT variant_id, sum(quantity) AS units FROM l JOIN o USING (order_id)
         WHERE created_at >= '2026-03-03' AND created_at < '2026-06-01' GROUP BY variant_id),
coming AS (SELECT variant_id, sum(quantity_received) AS coming FROM po_lines JOIN purchase_orders USING (po_id) WHERE status = 'open' GROUP BY variant_id),
latest AS (SELECT variant_id, max(po_id) AS po_id FROM po_lines GROUP BY variant_id),
lead_times AS (SELECT variant_id, lead_time_days AS lead FROM latest JOIN purchase_orders USING (po_id)),
fill AS (SELECT median(lead) AS fill FROM l JOIN lead_times USING (variant_id)),
p AS (SELECT variant_id, status, inventory_quantity, coalesce(units, 0) AS units, greatest(inventory_quantity, 0) + coalesce(coming, 0) AS available,
             CAST(coalesce(lead, fill) AS DOUBLE) AS lead
      FROM product_variants LEFT JOIN sold USING (variant_id) LEFT JOIN coming USING (variant_id) LEFT JOIN lead_times USING (variant_id), fill),
d AS (SELECT *, CASE WHEN units > 0 THEN 90.0 * available / units END AS cover FROM p)
SELECT variant_id, CAST(units AS BIGINT) AS units_90d, CAST(available AS BIGINT) AS available, lead AS lead_time_days, CAST(cover AS DOUBLE) AS days_of_cover,
       CASE WHEN status = 'active' AND cover < lead THEN 'reorder' WHEN inventory_quantity > 0 AND units = 0 THEN 'clear' ELSE 'hold' END AS decision,
       CAST(CASE WHEN status = 'active' AND cover < lead THEN ceil(units * lead / 90 - available) ELSE 0 END AS BIGINT) AS reorder_units
FROM d
