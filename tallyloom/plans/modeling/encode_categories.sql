-- Vocabularies of customer attributes: codes from 0 in code-point order, with row counts.
WITH s AS (
  SELECT 'acquisition_source' AS column_name, coalesce(acquisition_source, 'unknown') AS value FROM shop_customers
  UNION ALL SELECT 'default_country', coalesce(default_country, 'unknown') FROM shop_customers
  UNION ALL SELECT 'gender_segment_affinity', coalesce(gender_segment_affinity, 'unknown') FROM shop_customers
  UNION ALL SELECT 'city', coalesce(city, 'unknown') FROM shop_customers
), c AS (SELECT column_name, value, count(*) AS rows FROM s GROUP BY ALL)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code, rows FROM c
