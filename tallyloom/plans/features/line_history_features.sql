-- Everything strictly before the order, by plain comparison of times.
WITH o AS (SELECT order_id, max(updated_at) AS updated_at FROM shop_orders GROUP BY order_id),
cur AS (SELECT DISTINCT s.order_id, s.customer_id, s.created_at, s.total_price FROM shop_orders s JOIN o USING (order_id, updated_at)),
mail AS (SELECT DISTINCT event_id, customer_id, event_type, "timestamp" AS at FROM email_events),
sold AS (SELECT a.order_id, count(b.order_id) AS n, coalesce(sum(b.total_price), 0) AS spend
         FROM cur a LEFT JOIN cur b ON a.customer_id = b.customer_id AND b.created_at < a.created_at GROUP BY a.order_id),
back AS (SELECT a.order_id, count(r.refund_id) AS n FROM cur a LEFT JOIN
         (SELECT refund_id, customer_id, refunds.created_at FROM refunds JOIN cur USING (order_id)) r
         ON a.customer_id = r.customer_id AND r.created_at < a.created_at GROUP BY a.order_id),
mailed AS (SELECT a.order_id, count(*) FILTER (m.event_type = 'opened') AS opens, count(*) FILTER (m.event_type = 'clicked') AS clicks,
           max(m.at) AS last_at FROM cur a LEFT JOIN mail m ON a.customer_id = m.customer_id AND m.at < a.created_at GROUP BY a.order_id),
lines AS (SELECT DISTINCT line_item_id, order_id, variant_id, CAST(created_at AS DATE) AS day, created_at FROM order_lines JOIN cur USING (order_id)),
asked AS (SELECT DISTINCT variant_id, day FROM lines),
moved AS (SELECT q.variant_id, q.day, count(*) FILTER (m.type = 'return') AS returns, count(*) FILTER (m.type = 'sale') AS sales
          FROM asked q LEFT JOIN stock_movements m ON m.variant_id = q.variant_id AND m.date < q.day GROUP BY q.variant_id, q.day)
SELECT line_item_id, sold.n AS prior_orders, spend AS prior_spend, back.n AS prior_refunds, opens AS email_open_count, clicks AS email_click_count,
       coalesce(CAST(floor((epoch_us(created_at) - epoch_us(last_at)) / 86400000000) AS INTEGER), 999) AS days_since_last_email,
       CASE WHEN sales > 0 THEN round_even(returns / sales, 4) ELSE 0 END AS variant_return_rate
FROM lines JOIN sold USING (order_id) JOIN back USING (order_id) JOIN mailed USING (order_id) JOIN moved USING (variant_id, day)
