-- Latest stated stock, return rate and restock count per variant.
SELECT variant_id,
       CAST(coalesce(arg_max(running_balance, (date, row_seq)) FILTER (WHERE running_balance IS NOT NULL), 0) AS BIGINT) AS variant_latest_stock,
       CASE WHEN count(*) FILTER (WHERE type = 'sale') > 0
            THEN round_even(count(*) FILTER (WHERE type = 'return') / count(*) FILTER (WHERE type = 'sale'), 4) ELSE 0.0 END AS variant_return_rate,
       count(*) FILTER (WHERE type = 'po_receipt') AS variant_restock_count
FROM stock_movements GROUP BY variant_id
