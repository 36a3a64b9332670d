SELECT CAST(created_at AS DATE) AS order_date, financial_status, count(*) AS orders,
       CAST(sum(total_price) AS DECIMAL(38, 2)) AS revenue, CAST(sum(total_discounts) AS DECIMAL(38, 2)) AS discounts
FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id, updated_at DESC)
GROUP BY ALL
