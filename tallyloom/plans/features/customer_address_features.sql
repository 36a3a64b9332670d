-- City and postcode district per customer.
SELECT customer_id, coalesce(city, 'unknown') AS city, coalesce(split_part(postcode, ' ', 1), 'unknown') AS postcode_district
FROM shop_customers
