WITH m AS (SELECT * FROM stock_movements WHERE date <= '2026-05-31'),
level AS (SELECT variant_id, location_id, date, arg_max(running_balance, row_seq) AS stock FROM m WHERE running_balance IS NOT NULL GROUP BY ALL),
-- The stock of every calendar day from the first one known.
cal AS (SELECT variant_id, location_id, CAST(unnest(generate_series(first, DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS date FROM (SELECT variant_id, location_id, min(date) AS first FROM level GROUP BY ALL)),
held AS (SELECT c.*, l.stock FROM cal c ASOF JOIN level l ON c.variant_id = l.variant_id AND c.location_id = l.location_id AND c.date >= l.date),
gone AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY variant_id, location_id ORDER BY date) AS INT) AS stretch FROM held WHERE stock <= 0),
s AS (SELECT variant_id, location_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INT) AS days FROM gone GROUP BY variant_id, location_id, stretch),
u AS (SELECT s.*, (SELECT coalesce(sum(abs(quantity_delta)), 0) FROM m WHERE type = 'sale' AND m.variant_id = s.variant_id AND m.location_id = s.location_id
                   AND m.date >= s.start_date - 28 AND m.date < s.start_date) / 28.0 AS daily_units,
             (SELECT coalesce(sum(abs(quantity_delta)), 0) FROM m WHERE type = 'sale' AND m.variant_id = s.variant_id AND m.location_id = s.location_id
                   AND m.date BETWEEN s.start_date AND s.end_date) AS sold FROM s)
SELECT variant_id, location_id, start_date, days, CAST(daily_units AS DOUBLE) AS daily_units, CAST(greatest(days * daily_units - sold, 0) AS DOUBLE) AS missed_units,
       CAST(greatest(days * daily_units - sold, 0) AS DOUBLE) * CAST(price AS DOUBLE) AS missed_revenue
FROM u LEFT JOIN product_variants USING (variant_id)
