-- Scores by comparing every customer with every buyer.
WITH cur AS (SELECT DISTINCT ON (order_id) order_id, customer_id FROM shop_orders ORDER BY order_id, updated_at DESC),
b AS (SELECT DISTINCT customer_id, product_id FROM order_lines JOIN cur USING (order_id) WHERE customer_id IS NOT NULL),
common AS (SELECT a.customer_id, c.customer_id AS buyer, count(*) AS n FROM b a JOIN b c ON a.product_id = c.product_id AND a.customer_id <> c.customer_id GROUP BY ALL),
size AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
scored AS (SELECT m.customer_id, p.product_id, sum(n) / any_value(buyers) AS score FROM common m JOIN b p ON p.customer_id = m.buyer JOIN size ON size.product_id = p.product_id
           WHERE p.product_id IN (SELECT product_id FROM product_variants WHERE status = 'active') GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank
           FROM scored s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.customer_id = s.customer_id AND b.product_id = s.product_id))
SELECT customer_id, rank, product_id, score FROM ranked WHERE rank <= 5
