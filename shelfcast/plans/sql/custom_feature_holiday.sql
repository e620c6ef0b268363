-- uses: gap_fill
WITH entries AS (
    SELECT sku, unnest(regexp_extract_all(holidays, '''([^'']*)''', 1)) AS entry FROM item_holidays
),
days AS (
    SELECT DISTINCT sku, try_strptime(entry, '%m/%d/%Y')::DATE AS holiday
    FROM entries
    WHERE regexp_full_match(entry, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
)
SELECT g.sku, store_id, date, units, count(holiday)::INT AS _holiday_days
FROM gap_fill g
LEFT JOIN days ON days.sku = g.sku AND holiday BETWEEN date AND date + 6
GROUP BY g.sku, store_id, date, units
