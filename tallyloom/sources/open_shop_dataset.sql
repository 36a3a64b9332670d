-- Per shop table: presence, rows, rows without exact repeats, null and repeated first-column keys.
SELECT 'shop_orders' AS table_name, true AS present, (SELECT count(*) FROM shop_orders) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
       (SELECT count(*) FROM shop_orders WHERE order_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'order_lines' AS table_name, true AS present, (SELECT count(*) FROM order_lines) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows,
       (SELECT count(*) FROM order_lines WHERE line_item_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT line_item_id FROM order_lines WHERE line_item_id IS NOT NULL GROUP BY line_item_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'product_variants' AS table_name, true AS present, (SELECT count(*) FROM product_variants) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM product_variants)) AS distinct_rows,
       (SELECT count(*) FROM product_variants WHERE variant_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT variant_id FROM product_variants WHERE variant_id IS NOT NULL GROUP BY variant_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shop_customers' AS table_name, true AS present, (SELECT count(*) FROM shop_customers) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS distinct_rows,
       (SELECT count(*) FROM shop_customers WHERE customer_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'refunds' AS table_name, true AS present, (SELECT count(*) FROM refunds) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM refunds)) AS distinct_rows,
       (SELECT count(*) FROM refunds WHERE refund_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT refund_id FROM refunds WHERE refund_id IS NOT NULL GROUP BY refund_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'stock_movements' AS table_name, true AS present, (SELECT count(*) FROM stock_movements) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_movements)) AS distinct_rows,
       (SELECT count(*) FROM stock_movements WHERE movement_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT movement_id FROM stock_movements WHERE movement_id IS NOT NULL GROUP BY movement_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'purchase_orders' AS table_name, true AS present, (SELECT count(*) FROM purchase_orders) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS distinct_rows,
       (SELECT count(*) FROM purchase_orders WHERE po_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT po_id FROM purchase_orders WHERE po_id IS NOT NULL GROUP BY po_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'po_lines' AS table_name, true AS present, (SELECT count(*) FROM po_lines) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM po_lines)) AS distinct_rows,
       (SELECT count(*) FROM po_lines WHERE row_seq IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT row_seq FROM po_lines WHERE row_seq IS NOT NULL GROUP BY row_seq HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'ad_daily' AS table_name, true AS present, (SELECT count(*) FROM ad_daily) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_daily)) AS distinct_rows,
       (SELECT count(*) FROM ad_daily WHERE platform IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT platform FROM ad_daily WHERE platform IS NOT NULL GROUP BY platform HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'email_events' AS table_name, true AS present, (SELECT count(*) FROM email_events) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM email_events)) AS distinct_rows,
       (SELECT count(*) FROM email_events WHERE event_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT event_id FROM email_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'support_tickets' AS table_name, true AS present, (SELECT count(*) FROM support_tickets) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM support_tickets)) AS distinct_rows,
       (SELECT count(*) FROM support_tickets WHERE ticket_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT ticket_id FROM support_tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'bank_transactions' AS table_name, true AS present, (SELECT count(*) FROM bank_transactions) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_transactions)) AS distinct_rows,
       (SELECT count(*) FROM bank_transactions WHERE transaction_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT transaction_id FROM bank_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)) AS repeated_keys
