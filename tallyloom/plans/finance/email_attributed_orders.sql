-- Orders and revenue per email campaign for orders whose source is the email tool.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT nullif(regexp_replace(utm_campaign, '^\s+|\s+$', '', 'g'), '') AS campaign, count(*) AS orders,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue
FROM o WHERE lower(regexp_replace(utm_source, '^\s+|\s+$', '', 'g')) = 'klaviyo' GROUP BY 1
