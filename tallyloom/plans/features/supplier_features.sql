-- Supplier country, lead time and delivery delay from each variant's latest PO by id.
WITH v AS (SELECT variant_id, arg_max(po_id, (po_id, row_seq)) AS po_id FROM po_lines GROUP BY variant_id)
SELECT v.variant_id, v.po_id, p.supplier_country, p.lead_time_days,
       CAST(coalesce(datediff('day', p.expected_delivery, p.actual_delivery), 0) AS BIGINT) AS delivery_delay_days
FROM v LEFT JOIN purchase_orders p USING (po_id)
