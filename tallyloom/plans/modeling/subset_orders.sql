-- Current orders whose financial status is exactly 'refunded'.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT order_id, order_name, customer_id, created_at, updated_at, subtotal, total_discounts, total_shipping, total_tax, total_price,
       utm_source, utm_medium, utm_campaign, discount_code, financial_status
FROM o WHERE financial_status = 'refunded'
