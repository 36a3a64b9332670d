WITH h AS (SELECT DISTINCT order_id, product_id FROM order_lines), c AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, any_value(ca.n) AS orders_a, any_value(cb.n) AS orders_b,
       count(*) * CAST((SELECT count(DISTINCT order_id) FROM order_lines) AS DOUBLE) / (any_value(ca.n) * any_value(cb.n)) AS lift
FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id JOIN c ca ON ca.product_id = a.product_id JOIN c cb ON cb.product_id = b.product_id
GROUP BY 1, 2
