-- Daily ad totals per platform, campaign and day, merging split rows.
SELECT platform, campaign_name, date, CAST(sum(spend_gbp) AS DECIMAL(38,2)) AS spend, sum(impressions) AS impressions,
       sum(clicks) AS clicks, sum(conversions) AS conversions
FROM ad_daily WHERE campaign_name IS NOT NULL GROUP BY ALL
