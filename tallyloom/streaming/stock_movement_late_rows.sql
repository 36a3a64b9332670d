-- Movements that arrived after a later-dated movement of the same variant and location.
WITH m AS (SELECT movement_id, row_seq, variant_id, location_id, date, type, quantity_delta,
                  max(date) OVER (PARTITION BY variant_id, location_id ORDER BY row_seq
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_date
           FROM stock_movements)
SELECT *, CAST(datediff('day', date, latest_earlier_date) AS INTEGER) AS days_late
FROM m WHERE latest_earlier_date > date
