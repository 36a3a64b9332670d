-- Median-imputed, population z-scores of customers' order count and total spent.
WITH m AS (SELECT median(CAST(orders_count AS DOUBLE)) AS mo, median(CAST(total_spent AS DOUBLE)) AS ms FROM shop_customers),
f AS (SELECT customer_id, coalesce(CAST(orders_count AS DOUBLE), mo) AS o, coalesce(CAST(total_spent AS DOUBLE), ms) AS s FROM shop_customers, m),
st AS (SELECT avg(o) AS ao, stddev_pop(o) AS so, avg(s) AS a_s, stddev_pop(s) AS ss FROM f)
SELECT customer_id, CASE WHEN so = 0 THEN 0.0 ELSE (o - ao) / so END AS orders_count_z,
       CASE WHEN ss = 0 THEN 0.0 ELSE (s - a_s) / ss END AS total_spent_z
FROM f, st
