-- Email opens, clicks, distinct campaigns and whole days since the last event per customer.
SELECT customer_id, count(*) FILTER (WHERE event_type = 'opened') AS email_open_count,
         count(*) FILTER (WHERE event_type = 'clicked') AS email_click_count,
         count(DISTINCT campaign_id) AS email_campaign_count,
         CAST(floor((epoch_us(TIMESTAMP '2026-06-04 00:00:00') - epoch_us(timezone('UTC', max(timestamp)))) / 86400000000.0) AS BIGINT) AS days_since_last_email
  FROM (SELECT * FROM email_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
  WHERE event_type <> 'converted' AND customer_id IS NOT NULL GROUP BY customer_id
