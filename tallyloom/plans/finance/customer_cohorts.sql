WITH o AS (SELECT order_id, max_by(struct_pack(c := customer_id, d := created_at, p := total_price), updated_at) AS v FROM shop_orders GROUP BY order_id),
m AS (SELECT v.c AS customer_id, date_trunc('month', v.d) AS month, v.p AS p, min(date_trunc('month', v.d)) OVER (PARTITION BY v.c) AS first FROM o WHERE v.c IS NOT NULL),
s AS (SELECT customer_id, min(acquisition_source) AS src FROM shop_customers GROUP BY 1),
g AS (SELECT strftime(first, '%Y-%m') AS cohort_month, s.src AS acquisition_source, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
             count(DISTINCT m.customer_id) AS active, count(*) AS orders, CAST(sum(p) AS DECIMAL(38,2)) AS revenue
      FROM m LEFT JOIN s ON s.customer_id = m.customer_id GROUP BY 1, 2, 3),
n AS (SELECT strftime(first, '%Y-%m') AS cohort_month, s.src AS src, count(DISTINCT m.customer_id) AS size FROM m LEFT JOIN s ON s.customer_id = m.customer_id GROUP BY 1, 2)
SELECT g.cohort_month, g.acquisition_source, months_since, n.size AS cohort_customers, active AS active_customers, orders, revenue, active / n.size AS retention
FROM g JOIN n ON n.cohort_month = g.cohort_month AND n.src IS NOT DISTINCT FROM g.acquisition_source
