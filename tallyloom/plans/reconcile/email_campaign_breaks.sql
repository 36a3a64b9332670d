WITH o AS (SELECT order_id, max_by(struct_pack(s := utm_source, c := utm_campaign, p := total_price), updated_at) AS v FROM shop_orders GROUP BY order_id),
t AS (SELECT trim(v.c) AS campaign_id, count(*) AS n, sum(v.p) AS revenue FROM o WHERE lower(trim(v.s)) = 'klaviyo' GROUP BY 1)
SELECT e.campaign_id, e.attributed_orders, coalesce(t.n, 0) AS matched_orders, e.attributed_revenue_gbp, CAST(coalesce(t.revenue, 0) AS DECIMAL(38,2)) AS matched_revenue
FROM email_campaigns e LEFT JOIN t ON t.campaign_id = e.campaign_id
WHERE e.attributed_orders <> coalesce(t.n, 0) OR abs(e.attributed_revenue_gbp - coalesce(t.revenue, 0)) > 0.01
