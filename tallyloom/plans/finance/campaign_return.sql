-- Ad spend per platform and campaign against claimed conversions and tagged orders.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
t AS (SELECT regexp_replace(utm_campaign, '^\s+|\s+$', '', 'g') AS campaign_name, count(*) AS orders, sum(total_price) AS revenue
      FROM o WHERE utm_campaign IS NOT NULL GROUP BY 1),
a AS (SELECT platform, campaign_name, sum(spend_gbp) AS spend, sum(conversions) AS claimed_conversions,
             sum(conversion_value_gbp) AS claimed_value
      FROM ad_daily WHERE campaign_name IS NOT NULL GROUP BY ALL)
SELECT a.platform, a.campaign_name, CAST(a.spend AS DECIMAL(38,2)) AS spend,
       CAST(a.claimed_conversions AS BIGINT) AS claimed_conversions, CAST(a.claimed_value AS DECIMAL(38,2)) AS claimed_value,
       CAST(coalesce(t.orders, 0) AS BIGINT) AS orders, CAST(coalesce(t.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN a.spend = 0 THEN NULL ELSE CAST(coalesce(t.revenue, 0) AS DOUBLE) / CAST(a.spend AS DOUBLE) END AS roas
FROM a LEFT JOIN t USING (campaign_name)
