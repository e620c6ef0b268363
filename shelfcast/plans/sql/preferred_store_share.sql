-- uses: clean_lines, conform_customers
WITH known AS (
    SELECT customer_id, list(store_id) AS preferred FROM conform_customers GROUP BY customer_id
)
SELECT
    store_id,
    count(*) AS units,
    count(known.customer_id) AS known_units,
    count(DISTINCT known.customer_id) AS known_customers,
    count(*) FILTER (WHERE list_contains(preferred, store_id)) AS preferred_units,
    preferred_units / nullif(known_units, 0) AS preferred_share
FROM clean_lines
LEFT JOIN known ON known.customer_id = clean_lines.customer_id
WHERE store_id IS NOT NULL
GROUP BY store_id
