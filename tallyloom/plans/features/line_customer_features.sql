-- Customer, email and geography features per line through its order's customer.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_item_id) = 1), e AS (SELECT customer_id, count(*) FILTER (WHERE event_type = 'opened') AS email_open_count,
         count(*) FILTER (WHERE event_type = 'clicked') AS email_click_count,
         count(DISTINCT campaign_id) AS email_campaign_count,
         CAST(floor((epoch_us(TIMESTAMP '2026-06-04 00:00:00') - epoch_us(timezone('UTC', max(timestamp)))) / 86400000000.0) AS BIGINT) AS days_since_last_email
  FROM (SELECT * FROM email_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
  WHERE event_type <> 'converted' AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT l.line_item_id, c.orders_count, CAST(c.total_spent AS DOUBLE) AS total_spent, c.acquisition_source,
       CAST(coalesce(e.email_open_count, 0) AS BIGINT) AS email_open_count, CAST(coalesce(e.email_click_count, 0) AS BIGINT) AS email_click_count,
       CAST(coalesce(e.email_campaign_count, 0) AS BIGINT) AS email_campaign_count,
       CAST(coalesce(e.days_since_last_email, 999) AS BIGINT) AS days_since_last_email,
       coalesce(c.city, 'unknown') AS city, coalesce(split_part(c.postcode, ' ', 1), 'unknown') AS postcode_district
FROM l JOIN o USING (order_id) LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN e ON e.customer_id = o.customer_id
