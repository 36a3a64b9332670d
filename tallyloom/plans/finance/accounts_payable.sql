-- Amount still owed on purchase orders with no balance payment date.
SELECT CAST(coalesce(sum(CASE WHEN deposit_paid_at IS NOT NULL THEN CAST(total_cost_gbp AS DECIMAL(38,3)) / 2 ELSE total_cost_gbp END), 0) AS DECIMAL(38,3)) AS payable,
       count(*) AS open_pos, count(*) FILTER (WHERE deposit_paid_at IS NOT NULL) AS deposit_paid_pos
FROM purchase_orders WHERE balance_paid_at IS NULL
