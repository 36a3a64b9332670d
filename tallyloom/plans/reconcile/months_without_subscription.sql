-- Months with orders but no email-tool subscription charge on the bank statement.
WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT DISTINCT strftime(timezone('UTC', created_at), '%Y-%m') AS month FROM o
EXCEPT
SELECT DISTINCT strftime(date, '%Y-%m') FROM bank_transactions WHERE contains(upper(description), 'KLAVIYO')
