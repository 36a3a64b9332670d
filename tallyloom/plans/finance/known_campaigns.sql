-- Distinct campaign names known to the ad platforms and the email tool.
WITH n AS (
  SELECT campaign_name AS campaign, true AS in_ads, false AS in_email FROM ad_daily
  UNION ALL SELECT campaign_id, false, true FROM email_events
)
SELECT campaign, bool_or(in_ads) AS in_ads, bool_or(in_email) AS in_email FROM n WHERE campaign IS NOT NULL GROUP BY 1
