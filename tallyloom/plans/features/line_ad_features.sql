-- Each line's order-day ad metrics of its order's campaign, per platform.
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1), l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_item_id) = 1),
a AS (SELECT campaign_name, date,
        sum(spend_gbp) FILTER (WHERE platform = 'google') AS gs, sum(impressions) FILTER (WHERE platform = 'google') AS gi,
        sum(clicks) FILTER (WHERE platform = 'google') AS gc, sum(conversions) FILTER (WHERE platform = 'google') AS gv,
        sum(spend_gbp) FILTER (WHERE platform = 'meta') AS ms, sum(impressions) FILTER (WHERE platform = 'meta') AS mi,
        sum(clicks) FILTER (WHERE platform = 'meta') AS mc, sum(conversions) FILTER (WHERE platform = 'meta') AS mv
      FROM ad_daily WHERE campaign_name IS NOT NULL GROUP BY ALL)
SELECT l.line_item_id, CAST(coalesce(gs, 0) AS DOUBLE) AS google_spend, CAST(coalesce(gi, 0) AS BIGINT) AS google_impressions,
       CAST(coalesce(gc, 0) AS BIGINT) AS google_clicks, CAST(coalesce(gv, 0) AS BIGINT) AS google_conversions,
       CAST(coalesce(ms, 0) AS DOUBLE) AS meta_spend, CAST(coalesce(mi, 0) AS BIGINT) AS meta_impressions,
       CAST(coalesce(mc, 0) AS BIGINT) AS meta_clicks, CAST(coalesce(mv, 0) AS BIGINT) AS meta_conversions,
       CAST(coalesce(gs, 0) AS DOUBLE) + CAST(coalesce(ms, 0) AS DOUBLE) AS total_ad_spend,
       CAST(coalesce(gv, 0) + coalesce(mv, 0) AS BIGINT) AS total_ad_conversions
FROM l JOIN o USING (order_id)
LEFT JOIN a ON a.campaign_name = o.utm_campaign AND a.date = CAST(timezone('UTC', o.created_at) AS DATE)
