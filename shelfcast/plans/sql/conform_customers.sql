SELECT customer_id, nullif(store_pref, '') AS store_id
FROM customers
WHERE customer_id NOT IN ('', 'customer_id')
