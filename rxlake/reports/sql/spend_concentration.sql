WITH ranked AS (
    SELECT year, brand_cost::DECIMAL(24, 2) AS cost,
        row_number() OVER downwards AS place,
        sum(cost) OVER downwards AS reached,
        count(*) OVER (PARTITION BY year) AS n,
        nullif(sum(cost) OVER (PARTITION BY year), 0) AS total
    FROM gold_profiles
    WINDOW downwards AS (PARTITION BY year ORDER BY brand_cost DESC, npi)
)
SELECT year, n AS prescribers, sum(cost)::DOUBLE AS brand_cost,
    sum(cost) FILTER (place <= (n + 99) // 100)::DOUBLE / total AS top_1pct_share,
    sum(cost) FILTER (place <= (n + 9) // 10)::DOUBLE / total AS top_10pct_share,
    min(place) FILTER (2 * reached >= total) AS prescribers_for_half,
    sum((n + 1 - 2 * place) * cost::DOUBLE) / n / total AS gini
FROM ranked
GROUP BY year, n, total
