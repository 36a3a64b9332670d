-- Ad campaigns claiming conversions that no order carries, awareness campaigns excluded.
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), per AS (
  SELECT campaign_name AS campaign, sum(conversions) AS conversions,
         bool_or(coalesce(lower(campaign_objective) = 'awareness', false)) AS awareness
  FROM ad_daily WHERE campaign_name IS NOT NULL GROUP BY 1
), ordered AS (
  SELECT DISTINCT regexp_replace(utm_campaign, '^\s+|\s+$', '', 'g') AS campaign FROM o WHERE utm_campaign IS NOT NULL
)
SELECT campaign, CAST(conversions AS BIGINT) AS conversions FROM per
WHERE conversions > 0 AND NOT awareness AND campaign NOT IN (SELECT campaign FROM ordered WHERE campaign IS NOT NULL)
