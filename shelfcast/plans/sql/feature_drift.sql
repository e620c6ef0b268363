-- uses: feature_table
WITH sold AS (
    SELECT
        unnest(['sku', 'subclass', 'store_id', 'region_id', '_promo_category']) AS source_column,
        unnest([sku, subclass, store_id, region_id, _promo_category]) AS value,
        date, units
    FROM feature_table
    WHERE units > 0 AND date >= DATE '2018-01-01'
),
quarters AS (
    SELECT DISTINCT date_trunc('quarter', date)::DATE AS quarter_start
    FROM sold
    WHERE date > DATE '2020-01-01' AND EXISTS (FROM sold WHERE date <= DATE '2020-01-01')
),
shares AS (
    SELECT
        source_column, quarter_start,
        sum(CASE WHEN date <= DATE '2020-01-01' THEN units ELSE 0 END) AS trained,
        sum(CASE WHEN date > DATE '2020-01-01' THEN units ELSE 0 END) AS later,
        trained / sum(trained) OVER period AS p,
        later / sum(later) OVER period AS q
    FROM sold
    JOIN quarters ON date <= DATE '2020-01-01' OR date_trunc('quarter', date) = quarter_start
    GROUP BY source_column, quarter_start, value
    WINDOW period AS (PARTITION BY source_column, quarter_start)
),
terms AS (
    SELECT
        *,
        CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) / 2 ELSE 0 END
            + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) / 2 ELSE 0 END AS term
    FROM shares
)
SELECT
    source_column, quarter_start,
    sum(later)::BIGINT AS units,
    sum(CASE WHEN trained = 0 THEN later ELSE 0 END)::BIGINT AS unseen_units,
    CASE WHEN sum(term) < 1e-9 THEN 0 ELSE sum(term) END AS divergence
FROM terms
GROUP BY source_column, quarter_start
