-- uses: sales_panel
SELECT
    subclass,
    least(weekofyear(date), 52)::INT AS week_of_year,
    count(*) AS row_count,
    avg(units) AS mean_units,
    avg(units) / nullif(max(overall), 0) AS seasonal_index
FROM (SELECT *, avg(units) OVER (PARTITION BY subclass) AS overall FROM sales_panel)
GROUP BY subclass, week_of_year
