SELECT DISTINCT store_id, store_region::VARCHAR AS region_id
FROM stores
WHERE store_id NOT IN ('', 'store_id')
