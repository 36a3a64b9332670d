-- Trimmed order campaigns that no ad platform or email campaign knows by exact name.
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), c AS (
  SELECT regexp_replace(utm_campaign, '^\s+|\s+$', '', 'g') AS campaign FROM o
), known AS (
  SELECT campaign_name AS campaign FROM ad_daily WHERE campaign_name IS NOT NULL
  UNION SELECT campaign_id FROM email_events WHERE campaign_id IS NOT NULL
)
SELECT campaign, count(*) AS orders FROM c
WHERE campaign IS NOT NULL AND campaign <> '' AND campaign NOT IN (SELECT campaign FROM known)
GROUP BY campaign
