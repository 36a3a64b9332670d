-- Stock per variant and location after every movement has arrived.
SELECT variant_id, location_id, CAST(sum(quantity_delta) AS BIGINT) AS net_delta, count(*) AS movements,
       count(*) FILTER (WHERE type = 'sale') AS sales, count(*) FILTER (WHERE type = 'return') AS returns,
       count(*) FILTER (WHERE type = 'po_receipt') AS receipts, max(date) AS last_date,
       CAST(arg_max(running_balance, (date, row_seq)) FILTER (WHERE running_balance IS NOT NULL) AS BIGINT) AS stated_balance
FROM stock_movements GROUP BY variant_id, location_id
