-- Support tickets whose linked order, customer or product does not exist.
SELECT ticket_id, 'order' AS link, related_order_id AS missing_id FROM support_tickets
WHERE related_order_id IS NOT NULL AND related_order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT ticket_id, 'customer', customer_id FROM support_tickets
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT ticket_id, 'product', related_product_id FROM support_tickets
WHERE related_product_id IS NOT NULL AND related_product_id NOT IN (SELECT product_id FROM product_variants WHERE product_id IS NOT NULL)
