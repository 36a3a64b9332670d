WITH j AS (SELECT p.*, s.supplier_id AS known, s.country AS s_country, s.payment_terms AS s_terms, s.lead_time_days AS s_lead, s.currency AS s_currency
           FROM purchase_orders p LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id)
SELECT DISTINCT * FROM (
  SELECT po_id, 'supplier_id' AS field, CAST(NULL AS VARCHAR) AS expected, supplier_id AS actual FROM j WHERE known IS NULL
  UNION ALL SELECT po_id, 'country', s_country, supplier_country FROM j WHERE known IS NOT NULL AND s_country IS DISTINCT FROM supplier_country
  UNION ALL SELECT po_id, 'payment_terms', s_terms, payment_terms FROM j WHERE known IS NOT NULL AND s_terms IS DISTINCT FROM payment_terms
  UNION ALL SELECT po_id, 'lead_time_days', CAST(s_lead AS VARCHAR), CAST(lead_time_days AS VARCHAR) FROM j WHERE known IS NOT NULL AND s_lead IS DISTINCT FROM lead_time_days
  UNION ALL SELECT po_id, 'currency', s_currency, currency FROM j WHERE known IS NOT NULL AND s_currency IS DISTINCT FROM currency)
