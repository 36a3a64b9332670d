-- Ad spend per advertised campaign and day beside the orders tagged with it that day.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
a AS (SELECT campaign_name, date AS day, sum(spend_gbp) AS spend, sum(clicks) AS clicks, sum(conversions) AS claimed_conversions
      FROM ad_daily WHERE campaign_name IS NOT NULL GROUP BY ALL),
tags AS (SELECT regexp_replace(utm_campaign, '^\s+|\s+$', '', 'g') AS tag, CAST(timezone('UTC', created_at) AS DATE) AS day, total_price
         FROM o WHERE utm_campaign IS NOT NULL),
t AS (SELECT tag AS campaign_name, day, count(*) AS orders, sum(total_price) AS revenue FROM tags
      WHERE tag IN (SELECT campaign_name FROM ad_daily WHERE campaign_name IS NOT NULL) GROUP BY tag, day)
SELECT coalesce(a.campaign_name, t.campaign_name) AS campaign_name, coalesce(a.day, t.day) AS day,
       CAST(coalesce(a.spend, 0) AS DECIMAL(38,2)) AS spend, CAST(coalesce(a.clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(a.claimed_conversions, 0) AS BIGINT) AS claimed_conversions,
       CAST(coalesce(t.orders, 0) AS BIGINT) AS orders, CAST(coalesce(t.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM a FULL JOIN t ON a.campaign_name = t.campaign_name AND a.day = t.day
