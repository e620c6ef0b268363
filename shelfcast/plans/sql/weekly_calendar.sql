WITH starts AS (
    SELECT DISTINCT
        try_strptime(left(calendar_day, 6) || '20' || right(calendar_day, 2), '%m-%d-%Y')::DATE
            AS date
    FROM calendar_days
    WHERE day_of_week = 0 AND regexp_full_match(calendar_day, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
)
SELECT (row_number() OVER (ORDER BY date) - 1)::VARCHAR AS week_index, date
FROM starts
WHERE date IS NOT NULL
