-- Gross sales, discounts, refunds and net sales; passes when net is positive.
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), g AS (SELECT coalesce(sum(subtotal), 0) AS gross, coalesce(sum(total_discounts), 0) AS discounts FROM o),
r AS (SELECT coalesce(sum(coalesce(CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{0,4})?([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) AS DECIMAL(18,4)) END, 0)), 0) AS refunds FROM refunds)
SELECT CAST(gross AS DECIMAL(38,2)) AS gross, CAST(discounts AS DECIMAL(38,2)) AS discounts,
       CAST(refunds AS DECIMAL(38,2)) AS refunds, CAST(gross - discounts - refunds AS DECIMAL(38,2)) AS net,
       gross - discounts - refunds > 0 AS passed
FROM g, r
