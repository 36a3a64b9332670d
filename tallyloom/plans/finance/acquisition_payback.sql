WITH cur AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id, updated_at DESC),
cost AS (SELECT variant_id, arg_max(landed_cost_per_unit_gbp, row_seq) AS cost FROM po_lines GROUP BY variant_id),
units AS (SELECT order_id, sum(quantity * coalesce(cost, 0)) AS cost FROM (SELECT DISTINCT line_item_id, order_id, variant_id, quantity FROM order_lines)
          LEFT JOIN cost USING (variant_id) GROUP BY order_id),
back AS (SELECT order_id, sum(CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?')
                              THEN TRY_CAST(TRY_CAST(trim(amount) AS DOUBLE) AS DECIMAL(18, 4)) ELSE 0 END) AS refunded FROM refunds GROUP BY order_id),
o AS (SELECT order_id, customer_id, created_at, trim(utm_campaign) AS campaign_name,
             subtotal - total_discounts - coalesce(refunded, 0) - coalesce(cost, 0) AS profit
      FROM cur LEFT JOIN units USING (order_id) LEFT JOIN back USING (order_id) WHERE customer_id IS NOT NULL),
won AS (SELECT DISTINCT ON (customer_id) customer_id, campaign_name, strftime(created_at, '%Y-%m') AS month FROM o ORDER BY customer_id, created_at, order_id),
spend AS (SELECT campaign_name, strftime(date, '%Y-%m') AS month, sum(spend_gbp) AS spend FROM ad_daily WHERE campaign_name IS NOT NULL GROUP BY ALL),
days AS (SELECT won.campaign_name, won.month, CAST(created_at AS DATE) AS day, sum(profit) AS profit FROM o JOIN won USING (customer_id) GROUP BY ALL),
so_far AS (SELECT *, sum(profit) OVER (PARTITION BY campaign_name, month ORDER BY day) AS so_far FROM days)
SELECT s.campaign_name, s.month, any_value(s.spend) AS spend,
       (SELECT count(*) FROM won w WHERE w.campaign_name = s.campaign_name AND w.month = s.month) AS new_customers,
       CAST(any_value(s.spend) AS DOUBLE) / nullif((SELECT count(*) FROM won w WHERE w.campaign_name = s.campaign_name AND w.month = s.month), 0) AS cost_per_customer,
       coalesce(sum(d.profit), 0) AS profit, min(day) FILTER (so_far >= s.spend) AS paid_back_on
FROM spend s LEFT JOIN so_far d ON d.campaign_name = s.campaign_name AND d.month = s.month GROUP BY s.campaign_name, s.month
