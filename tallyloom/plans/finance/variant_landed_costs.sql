-- First and last landed cost per variant in purchase-order line file order.
SELECT variant_id, arg_min(landed_cost_per_unit_gbp, row_seq) AS first_cost, arg_max(landed_cost_per_unit_gbp, row_seq) AS last_cost,
       count(*) AS po_line_count, count(DISTINCT landed_cost_per_unit_gbp) AS distinct_costs
FROM po_lines GROUP BY 1
